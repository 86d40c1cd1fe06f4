"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the schema of ``docs`` and keep ``n_chars``
in sync with the text; empty input produces empty output. ``run`` materializes each stage's result as Parquet in
the shared directory and reads it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.defaults import EOS_TOKEN_ID, default_tokenizer_path
from gleanery.llm.frames import set_default_arrow_batch_size, quoted_columns
from gleanery.llm.near_duplicates import drop_near_duplicates
from gleanery.llm.packing import pack_documents
from gleanery.llm.quality import assess_quality
from gleanery.llm.repeats import find_repeats, remove_spans_from_text
from gleanery.llm.secret_scan import (
    find_secrets,
    redact_spans,
    expand_cuts_over_secrets,
)
from gleanery.session import materialize_parquet
from gleanery.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive and low-content documents, and strip boilerplate from the rest.

    Null and empty texts count as too short. Duplicate rows count as one document and are kept or dropped together.
    """
    set_default_arrow_batch_size(spark)
    return _unwrap_with_text(
        docs,
        assess_quality(_wrap_passthrough_columns(docs, "source")).filter("kept"),
        F.col("clean_text"),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (five-word shingle similarity of at least 0.8).

    Null, empty and blank texts are never clustered and are kept. Rows with the same id and text are deduplicated.
    """
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of at least 50 bytes that occur in an earlier document, without partially removing a secret.

    All rows are kept, even if their text becomes empty. Null and empty texts are unchanged, and duplicate rows
    are not matched against each other.
    """
    set_default_arrow_batch_size(spark)
    repeats_df = find_repeats(_wrap_passthrough_columns(docs)).withColumn(
        "cuts", expand_cuts_over_secrets(F.col("text"), F.col("repeats"))
    )
    return _unwrap_with_text(
        docs, repeats_df, remove_spans_from_text(F.col("text"), F.col("cuts"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder. Keeps all rows, even duplicates; null and empty texts are unchanged."""
    return _unwrap_with_text(
        docs,
        find_secrets(_wrap_passthrough_columns(docs)),
        redact_spans(F.col("text"), F.col("secrets")),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each segment with its token ids and position.

    A null or empty text yields only the EOS token. Duplicate rows are packed once per occurrence.
    """
    set_default_arrow_batch_size(spark)
    segments_df = pack_documents(
        docs, default_tokenizer_path(), EOS_TOKEN_ID
    ).withColumn("ids_crc32", F.crc32("ids"))
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_dedup", cut_repeated_text),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for _, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs


def _wrap_passthrough_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs and nest all non-text columns in ``rest`` so its outputs cannot overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        *input_cols,
        F.struct(*quoted_columns(docs.drop("text"))).alias("rest"),
    )


def _unwrap_with_text(
    docs: DataFrame, wrapped_df: DataFrame, text: Column
) -> DataFrame:
    """Restore ``wrapped_df`` to the schema of ``docs``, replacing the text and recomputing ``n_chars``."""
    unwrapped_df = wrapped_df.select("rest", text.alias("text")).select(
        "rest.*", "text"
    )
    return unwrapped_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *quoted_columns(docs)
    )
