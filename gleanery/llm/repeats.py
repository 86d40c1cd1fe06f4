"""Exact substring deduplication: find and remove text that already occurs in an earlier document."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.binding import let
from gleanery.llm import suffix_sort
from gleanery.llm.frames import store_and_clean_shuffle, left_join_results
from gleanery.session import MAX_BROADCAST_ROWS, get_shuffle_partitions

# Target bytes of text per suffix sort bucket. A task needs about 20x this much memory.
BUCKET_BYTES = 8 << 20
# Bytes of text sampled per bucket to detect hot anchors that would cause skew.
SAMPLE_BYTES = 8 << 10
# Use one task per bucket up to this limit. Above it, each task sorts several buckets sequentially.
MAX_TASKS = 200_000
# Max buckets for a single-stage shuffle. With more, blocks are too small to compress and shuffle efficiently.
FAN_OUT = 4096


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add a ``repeats`` column with the maximal ``(start, end)`` UTF-8 byte ranges found in an earlier document.

    A byte is repeated if it is part of a ``min_bytes``-byte substring that also occurs in a document with a smaller
    ``doc_id``. Substrings are compared byte by byte, never by hash, and never cross document boundaries. Rows with
    the same ``doc_id`` are not deduplicated against each other. Rows with a null ``doc_id``, or with text that is
    null or shorter than ``min_bytes``, are excluded from matching.

    Suffixes are shuffled as compressed runs, about 2-3x the size of the text. The bucket count scales with the
    corpus size. Above ``fan_out`` buckets, the shuffle uses two stages, each with a fan-out of the square root of
    the bucket count. Neither the bucket count nor the number of stages affects the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    texts = docs.filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= min_bytes)
    )
    sizes = texts.select("doc_id", F.octet_length("text").alias("size"))
    num_rows, num_ids, total_bytes = sizes.agg(
        F.count("*"), F.count_distinct("doc_id"), F.sum("size")
    ).first()
    # The join key only needs a text hash when doc_id is not unique.
    variant = F.xxhash64("text") if num_ids < num_rows else F.lit(0).cast("bigint")
    texts = texts.select(
        F.col("doc_id").cast("bigint"), variant.alias("variant"), "text"
    )
    spans = _find_repeated_spans(
        texts.distinct() if num_ids < num_rows else texts,
        total_bytes or 1,
        min_bytes,
        bucket_bytes,
        fan_out,
    )
    merged_spans = (
        spans.repartition("doc_id", "variant")
        .groupBy("doc_id", "variant")
        .agg(
            let(F.sort_array(F.collect_list(F.struct("start", "end"))), _merged).alias(
                "repeats"
            )
        )
    )
    joined = left_join_results(
        docs,
        merged_spans,
        {"doc_id": F.col("doc_id").cast("bigint"), "variant": variant},
    )
    return joined.withColumn("repeats", F.coalesce("repeats", F.array()))


def remove_spans_from_bytes(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` with the sorted, disjoint ``spans`` removed. Null is treated as empty."""

    def concat_gaps(data: Column) -> Column:
        starts = F.array_prepend(F.transform(spans, lambda span: span.end), 0)
        ends = F.array_append(
            F.transform(spans, lambda span: span.start), F.length(data)
        )
        # Casting between binary and string preserves the bytes, even for a truncated multi-byte character.
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )
        return F.array_join(segments, "").cast("binary")

    return let(F.coalesce(text, F.lit("")).cast("binary"), concat_gaps)


def remove_spans_from_text(text: Column, spans: Column) -> Column:
    """Like ``remove_spans_from_bytes``, but return a valid UTF-8 string and preserve nulls.

    A character is removed only if a span covers all of its bytes.
    """

    def align_spans(data: Column) -> Column:
        def align_to_char_boundary(position: Column, step: int) -> Column:
            def skip_continuation_byte(offset: Column, _: Column) -> Column:
                is_continuation_byte = data.substr(offset + 1, F.lit(1)).between(
                    F.lit(b"\x80"), F.lit(b"\xbf")
                )
                return F.when(is_continuation_byte, offset + step).otherwise(offset)

            return F.aggregate(F.lit([1, 2, 3]), position, skip_continuation_byte)

        def shrink_span(span: Column) -> Column:
            return F.struct(
                align_to_char_boundary(span.start, 1).alias("start"),
                align_to_char_boundary(span.end, -1).alias("end"),
            )

        return F.filter(
            F.transform(spans, shrink_span), lambda span: span.start < span.end
        )

    remaining = let(
        let(text.cast("binary"), align_spans),
        lambda aligned: remove_spans_from_bytes(text, aligned),
    )
    return F.when(F.size(spans) > 0, remaining.cast("string")).otherwise(text)


def _find_repeated_spans(
    texts: DataFrame, total_bytes: int, depth: int, bucket_bytes: int, fan_out: int
) -> DataFrame:
    num_partitions = get_shuffle_partitions(texts)
    num_buckets = num_partitions * math.ceil(
        total_bytes / bucket_bytes / num_partitions
    )
    stride = 1 if num_buckets <= fan_out else math.isqrt(num_buckets - 1) + 1
    hot_anchors = _find_hot_anchors(texts, total_bytes, depth, num_buckets)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runs = (
            table
            for batch in batches
            for table in suffix_sort.split_into_runs(batch, depth, hot_anchors)
        )
        return suffix_sort.partition_runs(runs, num_buckets, stride)

    def sort_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return suffix_sort.sort_bucket(blocks, depth)

    # A run's target bucket depends on neighbouring rows, so row order must be deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("doc_id", "variant")
    blocks = sorted_texts.mapInArrow(partition_batches, suffix_sort.BLOCK_SCHEMA)
    num_tasks = min(num_buckets, max(num_partitions, MAX_TASKS))
    if stride > 1:
        # Salt each bucket group across several relay tasks. Each task handles exactly one group.
        num_salts = max(num_tasks // (4 * stride), 1)
        partition_id = F.col("bucket") * num_salts + F.pmod(
            F.hash("payload"), num_salts
        )
        blocks = blocks.repartitionById(stride * num_salts, partition_id).mapInArrow(
            suffix_sort.relay_runs, blocks.schema
        )
    blocks = blocks.repartitionById(num_tasks, "bucket")
    return store_and_clean_shuffle(
        blocks.groupBy("bucket").applyInArrow(sort_blocks, suffix_sort.SPAN_SCHEMA)
    )


def _find_hot_anchors(
    texts: DataFrame, total_bytes: int, depth: int, num_buckets: int
) -> np.ndarray:
    """Return a bounded array of anchors whose distinct runs would fill half a bucket, estimated from a sample.

    Hot anchors only affect how windows are partitioned, not which repeats are found.
    """

    def extract_keyed_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs in suffix_sort.split_into_runs(
                batch, depth, np.empty(0, np.uint64)
            ):
                yield from pa.table(
                    {
                        "key": runs["key"].to_numpy().view(np.int64),
                        "run": runs["content"],
                    }
                ).to_batches()

    fraction = min(1.0, SAMPLE_BYTES * num_buckets / total_bytes)
    sample = texts.filter(F.pmod(F.xxhash64("doc_id"), 1 << 32) < fraction * (1 << 32))
    hot_anchors = (
        sample.mapInArrow(extract_keyed_runs, "key bigint, run binary")
        .select(
            "key", F.xxhash64("run"), (F.length("run") - depth + 1).alias("windows")
        )
        .distinct()
        .groupBy("key")
        .agg(F.sum("windows").alias("windows"))
        .filter(F.col("windows") > SAMPLE_BYTES / 2)
        .orderBy(F.desc("windows"), "key")
        .limit(min(2 * num_buckets, MAX_BROADCAST_ROWS))
    )
    return np.sort(hot_anchors.toArrow()["key"].to_numpy().view(np.uint64))


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. No two spans share a window, so sorting by start also sorts by end."""
    first_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(span.start > F.get(spans, i - 1).end, F.lit(True)),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(span.end < F.get(spans, i + 1).start, F.lit(True)),
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda first, last: F.struct(first.start.alias("start"), last.end.alias("end")),
    )
