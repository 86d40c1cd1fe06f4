"""Parse the API's catalog hierarchy (vehicle type, brand, model, model-year) and its reference months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.dates import parse_month_name
from gleanery.functions.numbers import parse_integer
from gleanery.functions.strict_json import parse_json_array, parse_json_object
from gleanery.functions.text import extract_group, strip
from gleanery.operators.relational import join_null_safe, keep_last
from gleanery.session import broadcast_if_small, materialize, get_shuffle_partitions

VEHICLE_KEYS = ["vehicle_type", "brand_code", "model_code", "year_code"]
# Endpoint -> (number of leading VEHICLE_KEYS that identify an entry, label column name).
CATALOG_LEVELS = {
    "brands": (2, "brand"),
    "models": (3, "model"),
    "years": (4, "year_label"),
}

# The API uses the sentinel year 32000 for new vehicles. Map it to a year before the first price tables.
NEW_VEHICLE_YEAR = 32000
NEW_VEHICLE_FILED_AS = 2000
FIRST_PRICED_YEAR = 2001
LAST_MONTH = date(2023, 7, 1)

_YEAR_FUEL_PATTERN = rf"^([0-9]{{4}}|{NEW_VEHICLE_YEAR})-([0-9])\z"


def parse_catalog_level(responses_df: DataFrame, endpoint: str) -> DataFrame:
    """Return every entry an endpoint has ever listed, with its parent keys and latest label."""
    depth, label_col = CATALOG_LEVELS[endpoint]
    *parent_keys, code_col = keys = VEHICLE_KEYS[:depth]
    body = (
        parse_json_object("body", ["Modelos"])["Modelos"]
        if endpoint == "models"
        else F.col("body")
    )
    entries_df = (
        responses_df.filter(f"endpoint = '{endpoint}'")
        .select(
            "response_id",
            *parent_keys,
            F.posexplode(parse_json_array(body)).alias("index", "entry"),
        )
        .withColumn("entry", parse_json_object("entry", ["Label", "Value"]))
        .selectExpr(
            *parent_keys,
            f"entry.Value AS {code_col}",
            f"entry.Label AS {label_col}",
            "response_id",
            "index",
        )
    )
    return (
        keep_last(entries_df, keys, ["response_id", "index"])
        .select(*keys, label_col)
        .dropna(subset=keys)
    )


def flatten_levels(
    brands_df: DataFrame, models_df: DataFrame, years_df: DataFrame
) -> DataFrame:
    """Inner-join the three levels into one row per model-year, parsing year and fuel from codes like ``2014-1``."""
    joined_df = join_null_safe(
        years_df,
        join_null_safe(models_df, brands_df, VEHICLE_KEYS[:2]),
        VEHICLE_KEYS[:3],
    )
    parsed_columns = {
        name: extract_group("year_code", _YEAR_FUEL_PATTERN, i).cast("int")
        for i, name in [(1, "year"), (2, "fuel")]
    }
    return joined_df.withColumns(parsed_columns).selectExpr(
        *VEHICLE_KEYS,
        "brand",
        "model",
        "year_label",
        f"if(year = {NEW_VEHICLE_YEAR}, {NEW_VEHICLE_FILED_AS}, year) AS model_year",
        "fuel AS fuel_code",
        f"year <=> {NEW_VEHICLE_YEAR} AS is_new",
    )


def build_model_years(responses_df: DataFrame) -> DataFrame:
    return flatten_levels(
        *[parse_catalog_level(responses_df, endpoint) for endpoint in CATALOG_LEVELS]
    )


def parse_reference_months(responses_df: DataFrame) -> DataFrame:
    """Return distinct ``(month_code, month)`` pairs; ``month`` is null if its name cannot be parsed."""
    return (
        responses_df.filter("endpoint = 'months'")
        .select(F.explode(parse_json_array("body")).alias("entry"))
        .select(parse_json_object("entry", ["Codigo", "Mes"]).alias("entry"))
        .select("entry.*")
        .distinct()
        .select(
            F.expr("Codigo AS month_code"),
            parse_month_name(strip("Mes")).alias("month"),
        )
        .filter("month_code IS NOT NULL")
        .distinct()
    )


def get_latest_month_per_code(
    months_df: DataFrame, last_month: date = LAST_MONTH
) -> DataFrame:
    """Return each code's latest month up to ``last_month``, so ``build_history_grid`` yields no duplicate requests."""
    return (
        months_df.filter(F.col("month") <= last_month)
        .groupBy("month_code")
        .agg(F.max("month").alias("month"))
    )


def max_month_code(months_df: DataFrame) -> Column:
    """Return the numerically largest month code as a scalar subquery."""
    return months_df.agg(
        F.max(parse_integer("month_code", "decimal(38,0)")).cast("string")
    ).scalar()


def build_history_grid(
    catalog_df: DataFrame, months_df: DataFrame, last_month: date = LAST_MONTH
) -> DataFrame:
    """Pair each model-year with every month in which it could have a price, starting the year before its release.

    Exploding each model-year into its eligible years turns the range join into an equi-join.
    """
    first_year_expr = (
        f"if(model_year < {FIRST_PRICED_YEAR}, {FIRST_PRICED_YEAR}, model_year - 1)"
    )
    years_expr = f"if({first_year_expr} <= {last_month.year}, sequence({first_year_expr}, {last_month.year}), NULL)"
    eligible_months_df = materialize(
        months_df.filter(F.col("month") <= last_month).withColumn(
            "year", F.year("month")
        )
    )
    return (
        catalog_df.repartition(get_shuffle_partitions(catalog_df), *VEHICLE_KEYS)
        .withColumn("year", F.expr(f"explode({years_expr})"))
        .join(
            broadcast_if_small(eligible_months_df, eligible_months_df.count()), "year"
        )
        .select(
            *VEHICLE_KEYS,
            "month_code",
            "month",
            "brand",
            "model",
            "model_year",
            "fuel_code",
        )
    )
