"""Rule-based quality filtering: per-document text metrics and per-host boilerplate removal."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.binding import let
from gleanery.llm.arrays import (
    EncodedWords,
    concat_ranges,
    split_words,
    segment_sums,
    ngram_codes,
)
from gleanery.llm.frames import map_slices, with_struct_fields, left_join_results
from gleanery.operators.relational import join_null_safe
from gleanery.session import materialize_parquet

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document filtering and boilerplate detection."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is boilerplate if it exceeds both a document count and a fraction of its host's documents.
    max_line_documents: int = 5
    max_line_share: float = 0.005
    # A document is rejected if boilerplate makes up more than this percentage of its word characters.
    max_boilerplate_percent: int = 50


def assess_quality(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the ``add_text_metrics`` columns, remove boilerplate lines, and flag the documents to keep.

    - ``base_failed``: the document is too short or too repetitive before boilerplate removal.
    - ``removed_lines`` and ``removed_chars``: the 0-based line numbers and word character count of its boilerplate.
    - ``clean_text``: the text without those lines; null if the text is null.
    - ``kept``: it passes the base checks and the boilerplate limit. Null and empty texts fail.

    Line comparison ignores case, spacing and numeric values. Blank lines are never removed. Identical documents
    on a host count once, so duplicates are left for deduplication instead of all being rejected. Rows with a null
    host are grouped as one host. Texts are shuffled only if the caller selects them.
    """
    join_keys = {
        "doc_id": F.col("doc_id"),
        "host": F.xxhash64(host_col),
        "digest": F.xxhash64("text"),
    }
    assessed_df = left_join_results(
        add_text_metrics(docs),
        _find_boilerplate_lines(docs, join_keys, limits),
        join_keys,
    ).withColumns(
        {
            "removed_lines": F.coalesce("removed_lines", F.array()),
            "removed_chars": F.coalesce("removed_chars", F.lit(0)),
            "base_failed": (F.col("n_words") < limits.min_words)
            | (
                100 * F.col("n_repeat_words")
                > limits.max_repeat_percent * F.col("n_words")
            ),
        }
    )
    exceeds_boilerplate_limit = 100 * F.col(
        "removed_chars"
    ) > limits.max_boilerplate_percent * F.col("word_chars")
    return assessed_df.withColumns(
        {
            "clean_text": _remove_lines(F.col("text"), F.col("removed_lines")),
            "kept": ~F.col("base_failed") & ~exceeds_boilerplate_limit,
        }
    )


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add exact word-level metrics for each text. Words are split on ASCII whitespace; a null text has no words.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: the number of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    return with_struct_fields(docs, map_slices(F.col("text"), _compute_metrics, schema))


def _find_boilerplate_lines(
    docs: DataFrame, join_keys: dict[str, Column], limits: QualityThresholds
) -> DataFrame:
    """Return the boilerplate line numbers and character count for each document that contains boilerplate."""
    normalized_text = F.regexp_replace(
        "text", r"[\x09\x0B-\x0D\x20]{2,}|[\x09\x0B-\x0D]", " "
    )
    lines_df = materialize_parquet(
        docs.select(
            *[value.alias(name) for name, value in join_keys.items()],
            F.split(normalized_text, "\n").alias("lines"),
        )
        .select(*join_keys, F.posexplode("lines").alias("number", "line"))
        .select(
            *join_keys,
            "number",
            F.xxhash64(F.regexp_replace(F.lower(F.trim("line")), "[0-9]+", "0")).alias(
                "line"
            ),
            F.length(F.replace("line", F.lit(" "))).alias("chars"),
        )
        .filter("chars > 0")
    )
    # Spark's distinct count shuffles on both the key and the value, which mitigates skew from a hot line or host.
    host_counts_df = lines_df.groupBy("host").agg(
        F.count_distinct("digest").alias("host_documents")
    )
    line_counts_df = lines_df.groupBy("host", "line").agg(
        F.count_distinct("digest").alias("documents")
    )
    boilerplate_df = (
        join_null_safe(
            line_counts_df.filter(F.col("documents") > limits.max_line_documents),
            host_counts_df,
            ["host"],
        )
        .filter(F.col("documents") > limits.max_line_share * F.col("host_documents"))
        .select("host", "line")
    )
    return (
        join_null_safe(lines_df, boilerplate_df, ["host", "line"], "left_semi")
        .distinct()
        .groupBy(*join_keys)
        .agg(
            F.sort_array(F.collect_list("number")).alias("removed_lines"),
            F.sum("chars").alias("removed_chars"),
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return F.when(
        F.size(line_numbers) > 0,
        F.array_join(let(F.split(text, "\n"), filter_lines), "\n"),
    ).otherwise(text)


def _compute_metrics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)

    def sum_per_text(per_word: pa.Array) -> np.ndarray:
        return segment_sums(per_word.to_numpy()[words.codes], words.offsets)

    counts = [
        np.diff(words.offsets),
        sum_per_text(pc.utf8_length(words.vocabulary)),
        sum_per_text(pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    ]
    return pa.StructArray.from_arrays(counts, METRIC_COLUMNS)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    non_blank_lines = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in _as_bytes(texts)
    ]
    return np.array(
        [len(lines) - len(set(lines)) for lines in non_blank_lines], np.int64
    )


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    codes, counts = ngram_codes(words, REPEAT_NGRAM_SIZE, per_text=True)
    order = np.argsort(codes)
    duplicate_indices = np.flatnonzero(np.diff(codes[order]) == 0)
    starts = concat_ranges(words.offsets[:-1], counts)[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        is_repeated[starts + offset] = True
    return segment_sums(is_repeated, words.offsets)
