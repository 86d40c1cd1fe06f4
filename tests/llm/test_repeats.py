import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gleanery.llm import jobs, suffix_sort
from gleanery.llm.repeats import (
    remove_spans_from_bytes,
    find_repeats,
    remove_spans_from_text,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, records, read_table_rows

NO_ANCHORS = np.empty(0, np.uint64)


def reference_repeated_ranges(rows, window_size):
    """Yield the maximal removed byte ranges and the remaining bytes for each ``(doc_id, text)`` row."""
    first_doc_by_window = {}
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - window_size + 1):
            first_doc_by_window.setdefault(data[start : start + window_size], doc_id)
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + window_size]] < doc_id
            ):
                removal_mask[start : start + window_size] = b"x" * window_size
        yield [run.span() for run in re.finditer(b"x+", removal_mask)], bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


def make_overlapping_texts(seed, count):
    rng = random.Random(seed)
    source_text = make_random_text(seed, 300) + "ab" * 200 + "😀é" * 60
    offsets_per_text = (rng.sample(range(len(source_text)), 4) for _ in range(count))
    return [
        "".join(source_text[start : start + rng.randint(0, 120)] for start in offsets)
        for offsets in offsets_per_text
    ]


def make_record_batch(texts):
    return pa.record_batch(
        {"doc_id": range(len(texts)), "variant": [0] * len(texts), "text": texts}
    )


@pytest.mark.parametrize("depth", [1, 7, 8, 19, 50])
def test_group_equal_windows_returns_exactly_the_repeated_windows(depth):
    data = "".join(make_overlapping_texts(depth, 30)).encode() + bytes(70)
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    suffixes, groups = suffix_sort.group_equal_windows(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), depth
    )
    counts = Counter(windows)
    sorted_windows = [windows[start] for start in suffixes]
    assert sorted_windows == sorted(window for window in windows if counts[window] > 1)
    assert (
        len(set(zip(sorted_windows, groups)))
        == len(set(sorted_windows))
        == len(set(groups))
    )


@pytest.mark.parametrize(
    ("depth", "hot_share"), [(50, 0), (50, 2), (1, 0), (3, 1), (21, 3)]
)
def test_small_buffers_and_hot_anchors_do_not_affect_results(
    monkeypatch, depth, hot_share
):
    monkeypatch.setattr(suffix_sort, "SCAN_WINDOWS", 300)
    monkeypatch.setattr(suffix_sort, "BUFFER_BYTES", 3000)
    texts = make_overlapping_texts(1, 40) * 3
    blocks_by_bucket = defaultdict(list)
    keys = np.unique(
        pa.concat_tables(
            suffix_sort.split_into_runs(make_record_batch(texts), depth, NO_ANCHORS)
        )["key"]
    )
    runs = suffix_sort.split_into_runs(
        make_record_batch(texts), depth, keys[::hot_share] if hot_share else NO_ANCHORS
    )
    for batch in suffix_sort.partition_runs(runs, 5):
        for row_index, bucket in enumerate(batch["bucket"].to_pylist()):
            blocks_by_bucket[bucket].append(batch.slice(row_index, 1))
    removal_masks = [bytearray(len(text.encode())) for text in texts]
    for spans in (
        spans
        for bucket in blocks_by_bucket.values()
        for spans in suffix_sort.sort_bucket(bucket, depth)
    ):
        for span in spans.to_pylist():
            removal_masks[span["doc_id"]][span["start"] : span["end"]] = b"x" * (
                span["end"] - span["start"]
            )
    actual = [
        [run.span() for run in re.finditer(b"x+", mask)] for mask in removal_masks
    ]
    assert actual == [
        spans for spans, _ in reference_repeated_ranges(enumerate(texts), depth)
    ]


def test_duplicate_texts_do_not_skew_buckets():
    runs = suffix_sort.split_into_runs(
        make_record_batch([make_random_text(1, 12)] * 4000), 50, NO_ANCHORS
    )
    sizes = pa.Table.from_batches(suffix_sort.partition_runs(runs, 20))[
        "runs"
    ].to_numpy()
    assert len(sizes) == 20 and sizes.max() < 1.5 * sizes.mean()


def test_high_bucket_count_does_not_fragment_blocks():
    runs = list(
        suffix_sort.split_into_runs(
            make_record_batch([make_random_text(seed, 2000) for seed in range(100)]),
            50,
            NO_ANCHORS,
        )
    )
    few_buckets, many_buckets = (
        pa.Table.from_batches(suffix_sort.partition_runs(runs, *partition_args))
        for partition_args in ((100, 1), (120_000, 347))
    )
    assert (
        len(many_buckets) <= 347
        and many_buckets["payload"].nbytes < 1.25 * few_buckets["payload"].nbytes
    )


def test_two_stage_shuffle_matches_reference(spark):
    rows = list(enumerate(make_overlapping_texts(3, 80) * 2))
    result = (
        find_repeats(documents(spark, rows), bucket_bytes=500, fan_out=8)
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row["repeats"])) for row in result] == [
        spans for spans, _ in reference_repeated_ranges(rows, 50)
    ]


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(9, 40_000)
    rows = [
        *enumerate(
            [
                *make_overlapping_texts(2, 60),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                long_text,
                long_text[5:],
                "z" * 200_000,
                "z" * 50,
                "z" * 49,
            ]
        )
    ]
    rows += [
        rows[7],
        (7, rows[3][1]),
        (None, rows[3][1]),
        (None, make_random_text(5, 30)),
        (999, make_random_text(5, 30)),
        (-5, rows[9][1]),
    ]
    repeats_df = find_repeats(
        with_conflicting_columns(documents(spark, rows), "repeats"),
        bucket_bytes=100_000,
    )
    result = records(
        repeats_df.withColumn(
            "left", remove_spans_from_bytes(F.col("text"), F.col("repeats"))
        )
    )
    expected = dict(zip(rows, reference_repeated_ranges(rows, 50)))
    assert len(result) == len(rows) and preserves_conflicting_columns(result)
    for row in result:
        assert (
            [tuple(span.values()) for span in row["repeats"]],
            row["left"],
        ) == expected[row["doc_id"], row["text"]]
    assert find_repeats(documents(spark, [])).isEmpty()


def test_span_removal_does_not_split_multibyte_characters(spark):
    repeats_df = find_repeats(
        documents(spark, ["éshared😀", "1©shared😁2", "shared😀", None]), min_bytes=6
    )
    deduplicated_df = repeats_df.select(
        "doc_id", remove_spans_from_text(F.col("text"), F.col("repeats"))
    )
    assert_rows(deduplicated_df, [(0, "éshared😀"), (1, "1©😁2"), (2, ""), (3, None)])


def test_report_matches_reference_on_sample_data(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in zip(
            rows, reference_repeated_ranges(rows, 50)
        )
    ]
    assert_rows(jobs.repeated_text_report(spark, small_dir), expected)
