"""Extract candidate values from court file pages and LLM responses, and resolve them to one value per field."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import (
    SPACE_PATTERN,
    extract_group,
    fill_template,
    fold_accents,
    strip,
    word_count,
)
from gleanery.operators.ordering import with_row_number
from gleanery.operators.relational import join_null_safe
from gleanery.session import materialize

DOCUMENT_KEYS = ["folder", "file_name"]
# Sentinel value the model returns for a field that the page does not mention.
NO_INFORMATION = "sem_informacao"
# Case fields that appear as explicit labels in court files.
CASE_FIELDS = (
    "processo_numero",
    "autor",
    "advogado_monitorado",
    "valor_acao",
    "data_distribuicao",
    "data_citacao",
    "data_publicacao_sentenca",
    "sentenca_resultado",
    "sentenca_dispositivo",
    "recurso",
    "recurso_origem",
    "estrategia",
)

PAGE_PROMPT = (
    "Below is page {page_index} of a court file. List the facts about the case that it states, one per "
    f"line, as field|value. Give {NO_INFORMATION} as the value where the page does not say.\n\n"
    "{page_text}"
)
REVIEW_PROMPT = (
    "These values were read from the pages of one court file. Weigh their mentions and choose the right "
    "one for each field. Answer with one line per field, as field | value | page_index.\n\n{payload}"
)


def page_block() -> Column:
    """Bucket page numbers into ranges. Page numbers are unique per file, so this bounds a file's rows per task."""
    return F.expr("shiftright(page, 12)")


def filter_dense_pages(
    pages_df: DataFrame, carry: Sequence[str] = ("page_text",)
) -> DataFrame:
    """Keep pages with more ``words`` than their document's median, and add a zero-based ``page_index``.

    This avoids model calls for cover, stamp and blank pages. ``carry`` lists additional columns to
    keep; ``page_text`` is the text with newlines removed.
    """
    word_counts_df = materialize(
        pages_df.filter("text IS NOT NULL")
        .withColumn("page_text", F.replace("text", F.lit("\n")))
        .select(*DOCUMENT_KEYS, "page", word_count("page_text").alias("words"), *carry)
        .distinct()
    )
    # The aggregation buffer holds one counter per distinct word count, not one entry per page.
    medians_df = word_counts_df.groupBy(*DOCUMENT_KEYS).agg(
        F.expr("median(words) AS median_words")
    )
    dense_pages_df = join_null_safe(word_counts_df, medians_df, DOCUMENT_KEYS).filter(
        "words > median_words"
    )
    return with_row_number(
        dense_pages_df, DOCUMENT_KEYS, ["page"], "number", block=page_block()
    ).selectExpr(
        *DOCUMENT_KEYS,
        "page",
        "int(number - 1) AS page_index",
        "words",
        "median_words",
        *carry,
    )


def build_page_requests(pages_df: DataFrame, template: str = PAGE_PROMPT) -> DataFrame:
    """Return the dense pages with a ``prompt`` column. The template may reference any of their columns."""
    return filter_dense_pages(pages_df).withColumn("prompt", fill_template(template))


def parse_reply_lines(replies_df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
    """Parse each pipe-delimited line of ``reply`` into ``output_cols``, dropping lines with the wrong field count."""
    exploded_lines = F.posexplode(F.split(strip("reply"), "\n")).alias(
        "line_index", "_line"
    )
    return (
        replies_df.select("*", exploded_lines)
        .withColumn("_parts", F.split("_line", r"\|"))
        .filter(f"size(_parts) = {len(output_cols)}")
        .selectExpr(
            "* EXCEPT (reply, _line, _parts)",
            *[f"get(_parts, {i}) AS {name}" for i, name in enumerate(output_cols)],
        )
    )


def candidates(page_replies_df: DataFrame) -> DataFrame:
    """Parse raw ``field|value`` candidates from each dense page's ``reply``, mapping ``NO_INFORMATION`` to null."""
    lines_df = parse_reply_lines(
        page_replies_df.select(*DOCUMENT_KEYS, "page", "page_index", "reply"),
        ["field", "value"],
    )
    return lines_df.withColumn("value", F.expr(f"nullif(value, '{NO_INFORMATION}')"))


def extract_stated_candidates(
    pages_df: DataFrame,
    document: Sequence[str],
    field_names: Sequence[str] = CASE_FIELDS,
) -> DataFrame:
    """Like ``candidates``, but use a regex instead of a model to parse entries like ``autor: Maria;`` from page text.

    Field names are case-insensitive, and an entry may span multiple lines. Entries without a terminating semicolon
    are skipped because their end is unknown. Repeated pages are deduplicated, and ``page_index`` is ``page - 1``.
    """
    field_pattern = f"(?i)({'|'.join(map(re.escape, field_names))}):"
    segments = F.split(
        F.regexp_replace("text", f"{SPACE_PATTERN}+", " "), f"(?={field_pattern})"
    )
    segments_df = pages_df.select(
        *document, "page", F.posexplode(segments).alias("line_index", "piece")
    )
    value = F.nullif(
        F.trim(extract_group("piece", f"^{field_pattern}([^;]*);", 2)),
        F.lit(NO_INFORMATION),
    )
    candidates_df = segments_df.withColumns(
        {"field": F.lower(extract_group("piece", f"^{field_pattern}")), "value": value}
    )
    return (
        candidates_df.filter("value != ''")
        .drop("piece")
        .distinct()
        .withColumn("page_index", F.col("page") - 1)
    )


def consolidate_candidates(
    candidates_df: DataFrame,
    count_case_variants: bool = False,
    document: Sequence[str] = DOCUMENT_KEYS,
) -> DataFrame:
    """Deduplicate to one row per document, field and normalised value, with its first page and ``mentions`` count.

    Normalisation ignores accents, the currency symbol, case and surrounding whitespace. Mentions that differ
    from the first in case or whitespace are counted only if ``count_case_variants`` is set.
    """
    group_keys = [*document, "field"]
    spelling_counts_df = (
        candidates_df.filter("value IS NOT NULL")
        .withColumn("spelling", F.replace(fold_accents("value"), F.lit("R$")))
        .groupBy(*group_keys, "spelling")
        .agg(
            F.expr("count(*) AS mentions"),
            F.expr("min(shiftleft(bigint(page_index), 32) + line_index) AS first_line"),
        )
    )
    mentions_expr = (
        "sum(mentions)" if count_case_variants else "min_by(mentions, first_line)"
    )
    return spelling_counts_df.groupBy(
        *group_keys, strip(F.upper("spelling")).alias("value")
    ).agg(
        F.expr("int(shiftright(min(first_line), 32)) AS page_index"),
        F.expr(f"{mentions_expr} AS mentions"),
    )


def select_most_mentioned_values(
    consolidated_df: DataFrame, document: Sequence[str] = DOCUMENT_KEYS
) -> DataFrame:
    """Select each field's most mentioned value, breaking ties by earliest page. ``alternatives`` counts the others."""
    return (
        consolidated_df.groupBy(*document, "field")
        .agg(
            F.expr(
                "min(struct(-mentions AS rank, page_index, value, mentions)) AS best"
            ),
            F.expr("count(*) - 1 AS alternatives"),
        )
        .select(
            *document,
            "field",
            "best.value",
            "best.mentions",
            "best.page_index",
            "alternatives",
        )
    )


def build_review_payloads(consolidated_df: DataFrame) -> DataFrame:
    """Serialise each document's distinct values as a JSON array for review in a single model call."""
    sorted_entries_expr = "sort_array(collect_list(struct(field, page_index, value, mentions))) AS entries"
    return (
        consolidated_df.groupBy(*DOCUMENT_KEYS)
        .agg(F.expr(sorted_entries_expr))
        .selectExpr(
            *DOCUMENT_KEYS,
            "bigint(size(entries)) AS candidates",
            "bigint(size(array_distinct(entries.field))) AS fields",
            """to_json(transform(entries, e -> named_struct(
                'field', e.field, 'value', e.value, 'page_index', e.page_index, 'mentions', e.mentions
            ))) AS payload""",
        )
    )
