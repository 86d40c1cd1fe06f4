"""Transform raw property ad snapshots into cleaned listings, quantiles and export sheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import find_integer
from gleanery.functions.text import extract_group, first_word, strip
from gleanery.operators.ordering import with_row_number
from gleanery.operators.relational import keep_latest

AD_KEYS = ["deal", "project_id"]
# The spreadsheet limit of 1,048,576 rows, minus one for the header.
MAX_SHEET_ROWS = 1_048_575

# Earlier loads wrote nulls as the strings "None" and "nan".
_NON_NULL_TEXT_PATTERN = r"(?s)^(?!(?:None|nan)\z).+"
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def get_current_listings(snapshots: DataFrame) -> DataFrame:
    """Parse and deduplicate the units in each ad's latest snapshot. ``amount`` is a sale price or monthly rent."""
    text_cols = ["neighborhood", "drill_down", "title", "ads_title"]
    latest_snapshots = keep_latest(snapshots, AD_KEYS, "datetime_update")
    return (
        latest_snapshots.withColumns(
            {
                name: extract_group(strip(name), _NON_NULL_TEXT_PATTERN, 0)
                for name in text_cols
            }
        )
        .select(
            "project_id",
            "deal",
            "neighborhood",
            F.expr("drill_down AS microzone"),
            F.lower(first_word(F.coalesce("title", "ads_title"))).alias(
                "property_type"
            ),
            find_integer("surface").alias("surface"),
            find_integer("price").alias("amount"),
            F.expr("""contains(lower(ads_title), "all'asta") AS in_auction"""),
        )
        .distinct()
        .withColumn("class_pricing", F.expr("if(amount IS NULL, 'unpriced', 'priced')"))
    )


def approximate_quantiles(snapshots: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate price and surface area quantiles per deal and neighbourhood.

    The relative rank error is about ``1 / accuracy``. Each task shuffles only one small sketch per group,
    so this scales to groups of any size.
    """
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    return (
        snapshots.unpivot(
            ["deal", "neighborhood"], ["price", "surface"], "measure", "text"
        )
        .withColumn("value", find_integer("text"))
        .groupBy("deal", "neighborhood", "measure")
        .agg(
            F.expr("count(value) AS n"),
            F.expr(
                f"percentile_approx(value, array({probabilities}), {accuracy}) AS q"
            ),
        )
        .filter("n > 0")
        .selectExpr(
            "* EXCEPT (q)",
            *[f"q[{index}] AS {name}" for index, name in enumerate(_QUANTILES)],
        )
    )


def number_distinct_rows(snapshots: DataFrame) -> DataFrame:
    """Deduplicate rows and add ``line``, a 1-based row number per deal ordered by ``project_id``."""
    # The row hash breaks ties within an ad, so even a heavily skewed ad is distributed across tasks.
    distinct_df = snapshots.distinct().withColumn(
        "tie_break", F.xxhash64(*snapshots.columns)
    )
    return with_row_number(
        distinct_df, ["deal"], ["project_id", "tie_break"], "line"
    ).drop("tie_break")


def build_chunk_index(numbered_df: DataFrame, chunk_sizes: Sequence[int]) -> DataFrame:
    """Return the row count and ad ID range of each chunk of ``number_distinct_rows`` output, per chunk size."""
    return (
        numbered_df.select(
            "deal",
            "project_id",
            "line",
            F.explode(F.lit(list(chunk_sizes))).alias("max_rows"),
        )
        .groupBy(
            "deal", "max_rows", F.expr("int((line - 1) div max_rows + 1) AS chunk")
        )
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(project_id) AS first_project_id"),
            F.expr("max(project_id) AS last_project_id"),
        )
    )
