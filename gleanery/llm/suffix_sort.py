"""Map and reduce sides of a distributed, depth-limited suffix sort: partition the suffixes, then sort each bucket.

Only the first ``depth`` bytes of a suffix, its *window*, are compared. A window's *anchor* is its minimizer: the
minimum hash of its short substrings. Equal windows have equal anchors, so the anchor serves as the partition key.
Consecutive windows usually share an anchor too, so they are shuffled as one *run* of text instead of ``depth``
bytes each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from gleanery.llm.arrays import (
    binary_array,
    hash_strings,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slices_by_size,
    string_buffers,
)

ANCHOR_BYTES = 16
# Max windows per run. Needed because text that repeats with a short period has the same anchor throughout.
RUN_WINDOWS = 48
# Windows to split into runs per chunk, and bytes of runs to buffer before shuffling or deduplicating them.
SCAN_WINDOWS = 1 << 16
BUFFER_BYTES = 24 << 20
# Runs to deserialize into one table, regardless of block size.
UNPACKED_RUNS = 1 << 14
# Each bucket is sorted in this many sub-partitions so that each one fits in the CPU cache.
NUM_PARTS = 64

BLOCK_SCHEMA = "bucket int, runs int, payload binary"
SPAN_SCHEMA = "doc_id bigint, variant bigint, start int, end int"
_LOCATION_COLUMNS = ["doc_id", "variant", "start"]
_NUMERIC_DTYPES = {
    "doc_id": "i8",
    "variant": "i8",
    "start": "i4",
    "size": "i4",
    "part": "u1",
    "target": "i4",
}


def split_into_runs(
    batch: pa.RecordBatch, depth: int, hot_anchors: np.ndarray
) -> Iterator[pa.Table]:
    """Split ``(doc_id, variant, text)`` rows into runs with a partition ``key``, covering each window exactly once.

    To avoid skew, a window whose anchor is in ``hot_anchors`` becomes its own run, keyed by a hash of all its bytes.
    """
    data, offsets = string_buffers(batch["text"])
    boundaries = np.unique(np.concatenate([offsets, offsets - depth + 1]))
    for chunk_start in range(0, len(data) - depth + 1, SCAN_WINDOWS):
        chunk = data[chunk_start : chunk_start + SCAN_WINDOWS + depth - 1]
        anchors = _compute_anchors(chunk, depth)
        is_segment_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        is_segment_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + len(anchors)]
                    )
                )
            ]
            - chunk_start
        ] = True
        segment_starts = np.flatnonzero(is_segment_start)
        segment_ends = np.append(segment_starts[1:], len(anchors))
        rows = np.searchsorted(offsets, chunk_start + segment_starts, "right") - 1
        is_hot = _isin_sorted(anchors[segment_starts], hot_anchors)
        strides = np.where(is_hot, 1, RUN_WINDOWS)
        within_text = chunk_start + segment_starts + depth <= offsets[rows + 1]
        segment_ids = lengths_to_segment_ids(
            run_counts := -((segment_starts - segment_ends) // strides) * within_text
        )
        starts = (
            segment_starts[segment_ids]
            + concat_ranges(0, run_counts) * strides[segment_ids]
        )
        sizes = (
            np.minimum(strides[segment_ids], segment_ends[segment_ids] - starts)
            + depth
            - 1
        )
        content = _gather(chunk, starts, sizes)
        rows = rows[segment_ids]
        is_hot = is_hot[segment_ids]
        keys = anchors[starts]
        if is_hot.any():
            keys[is_hot] = hash_strings(content.filter(is_hot))
        yield pa.table(
            {
                "doc_id": batch["doc_id"].to_numpy()[rows],
                "variant": batch["variant"].to_numpy()[rows],
                "start": (chunk_start + starts - offsets[rows]).astype(np.int32),
                "size": sizes.astype(np.int32),
                "key": keys,
                "content": content,
            }
        )


def partition_runs(
    tables: Iterable[pa.Table], num_buckets: int, stride: int = 1
) -> Iterator[pa.RecordBatch]:
    """Assign each run a ``target`` bucket and emit one compressed block per buffer and group of ``stride`` buckets.

    A run is a known duplicate if the same buffer contains its text under a smaller ``doc_id``. Duplicates are
    shuffled without their text and partitioned by ``doc_id``, so heavily repeated text does not skew one bucket.
    """
    for buffered in _buffer_tables(tables):
        runs, duplicates = _split_duplicate_runs(buffered)
        doc_keys = duplicates["doc_id"].to_numpy().view(np.uint64)
        duplicates = duplicates.drop_columns(["key", "content"]).append_column(
            "key", [doc_keys]
        )
        runs = pa.concat_tables([runs, duplicates], promote_options="default")
        parts, targets = np.divmod(mix64(runs["key"].to_numpy()), num_buckets)
        runs = runs.drop_columns("key").append_column(
            "part", [(parts % NUM_PARTS).astype(np.uint8)]
        )
        yield _serialize_blocks(
            runs.append_column("target", [targets.astype(np.int32)]), stride
        )


def relay_runs(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repack multi-bucket blocks into one block per buffer and bucket for the second shuffle stage."""
    return (
        _serialize_blocks(buffered, 1)
        for buffered in _buffer_tables(_deserialize_blocks(blocks))
    )


def sort_bucket(
    blocks: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Sort one bucket and yield the byte ranges of windows that also occur under a smaller ``doc_id``."""
    tables = (table.drop_columns("target") for table in _deserialize_blocks(blocks))
    pending, max_bytes = [], 2 * BUFFER_BYTES
    for buffered in _buffer_tables(tables):
        pending.append(buffered)
        if sum(table.nbytes for table in pending) > max_bytes:
            runs, duplicates = _split_duplicate_runs(pa.concat_tables(pending))
            pending, max_bytes = [runs], max(max_bytes, 2 * runs.nbytes)
            yield _build_span_batch(duplicates, 0, duplicates["size"].to_numpy())
    runs = pa.concat_tables(pending).combine_chunks()
    pending.clear()
    parts = runs["part"].to_numpy()
    # Coalesce small buckets into fewer sub-partitions.
    parts = parts % min(NUM_PARTS, 1 + len(runs) // 4096)
    for part in np.unique(parts):
        remaining, duplicates = _split_duplicate_runs(
            runs.take(np.flatnonzero(parts == part))
        )
        yield _build_span_batch(duplicates, 0, duplicates["size"].to_numpy())
        yield _find_repeats_in_runs(remaining, depth)


def group_equal_windows(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes of ``data`` whose first ``depth`` bytes are not unique, and their group IDs.

    Uses a most-significant-digit (MSD) radix sort. Each pass sorts every group by its next digit, which is as many
    bytes as fit in a 64-bit key alongside the group ID and suffix index. Singleton groups are dropped after each pass.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data), ">u8", padded, strides=1)
    group_ids = np.zeros(len(suffixes), np.uint64)
    sorted_bytes = 0
    while sorted_bytes < depth and len(suffixes):
        index_bits = len(suffixes).bit_length()
        digit_bits = 8 * min(
            depth - sorted_bytes,
            (64 - index_bits - int(group_ids[-1]).bit_length()) // 8,
        )
        keys = (
            group_ids << digit_bits | words[sorted_bytes:][suffixes] >> 64 - digit_bits
        ) << index_bits
        keys |= np.arange(len(keys), dtype=np.uint64)
        keys.sort()
        is_boundary = np.concatenate(
            [[True], (keys[1:] ^ keys[:-1]) >> index_bits != 0, [True]]
        )
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        suffixes = suffixes[(keys[tied] & (1 << index_bits) - 1).view(np.int64)]
        group_ids = np.cumsum(is_boundary[tied], dtype=np.uint64)
        sorted_bytes = sorted_bytes + digit_bits // 8
    return suffixes, group_ids.view(np.int64)


def _find_repeats_in_runs(runs: pa.Table, depth: int) -> pa.RecordBatch:
    """Return the spans of windows in ``runs`` that also occur under a smaller ``doc_id``.

    Runs with identical text must belong to the same document. Each distinct text is sorted only once.
    """
    encoded = runs["content"].combine_chunks().dictionary_encode()
    codes, (data, offsets) = encoded.indices.to_numpy(), string_buffers(
        encoded.dictionary
    )
    doc_ids = _min_doc_id_per_group(codes, runs["doc_id"].to_numpy())
    code_by_byte = lengths_to_segment_ids(np.diff(offsets))
    suffixes, group_ids = group_equal_windows(
        data, concat_ranges(offsets[:-1], np.diff(offsets) - depth + 1), depth
    )
    suffix_doc_ids = doc_ids[code_by_byte[suffixes]]
    repeated = np.sort(
        suffixes[
            suffix_doc_ids > _min_doc_id_per_group(group_ids, suffix_doc_ids)[group_ids]
        ]
    )
    breaks = np.flatnonzero(np.diff(repeated + code_by_byte[repeated], prepend=-2) > 1)
    span_starts = repeated[breaks]
    sizes = np.diff(breaks, append=len(repeated)) + depth - 1
    span_counts = np.diff(first_span := np.searchsorted(span_starts, offsets))[codes]
    span_indices = concat_ranges(first_span[codes], span_counts)
    relative_starts = span_starts - offsets[code_by_byte[span_starts]]
    return _build_span_batch(
        runs.select(_LOCATION_COLUMNS).take(lengths_to_segment_ids(span_counts)),
        relative_starts[span_indices],
        sizes[span_indices],
    )


def _build_span_batch(
    runs: pa.Table, relative_starts: np.ndarray | int, sizes: np.ndarray
) -> pa.RecordBatch:
    doc_ids, variants, starts = (runs[name].to_numpy() for name in _LOCATION_COLUMNS)
    bounds = [
        (starts + relative_starts).astype(np.int32),
        (starts + relative_starts + sizes).astype(np.int32),
    ]
    return pa.record_batch([doc_ids, variants, *bounds], [*_LOCATION_COLUMNS, "end"])


def _split_duplicate_runs(runs: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split ``runs`` into those that still need sorting and exact duplicates of a run from an earlier document."""
    codes = runs["content"].combine_chunks().dictionary_encode().indices.to_numpy()
    doc_ids = runs["doc_id"].to_numpy()
    is_duplicate = (doc_ids > _min_doc_id_per_group(codes, doc_ids)[codes]) | (
        pc.binary_length(runs["content"]).to_numpy() == 0
    )
    return runs.filter(~is_duplicate), runs.filter(is_duplicate)


def _min_doc_id_per_group(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids


def _compute_anchors(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the anchor of every window fully contained in ``data``."""
    ngram_size = min(ANCHOR_BYTES, (depth + 1) // 2)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=1).copy()
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in range(0, ngram_size, 8):
        hashes ^= (hashes >> 32) ^ (
            words[offset : offset + len(hashes)]
            << max(0, 8 * (offset + 8 - ngram_size))
        )
        hashes *= 0x9E3779B97F4A7C15
    covered_bytes = ngram_size
    while covered_bytes < depth:
        stride = min(covered_bytes - ngram_size + 1, depth - covered_bytes)
        hashes = np.minimum(hashes[:-stride], hashes[stride:])
        covered_bytes = covered_bytes + stride
    return hashes


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, "right") > np.searchsorted(
        sorted_values, values
    )


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    max_size = int(sizes.max(initial=1))
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(max_size, np.uint8)]), max_size
    )[starts]
    # Each fixed-width row holds the requested substring followed by padding, so keep every other element.
    interleaved = binary_array(
        rows.ravel(),
        lengths_to_offsets(np.column_stack([sizes, max_size - sizes]).ravel()),
    )
    return interleaved.take(np.arange(0, len(interleaved), 2))


def _buffer_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    pending, pending_bytes = [], 0
    for table in filter(len, tables):
        pending.append(table)
        pending_bytes += table.get_total_buffer_size()
        if pending_bytes >= BUFFER_BYTES:
            combined = pa.concat_tables(pending).combine_chunks()
            pending = []
            pending_bytes = 0
            yield combined
    if pending:
        yield pa.concat_tables(pending).combine_chunks()


def _serialize_blocks(table: pa.Table, stride: int) -> pa.RecordBatch:
    """Serialize runs into one compressed block per group of ``stride`` target buckets.

    Each payload holds the numeric columns, then the text lengths, then the text bytes.
    """
    group_ids = table["target"].to_numpy() // stride
    (runs,) = table.take(np.argsort(group_ids, kind="stable")).to_batches()
    (bucket_ids, counts), (data, offsets) = np.unique(
        group_ids, return_counts=True
    ), string_buffers(runs["content"])
    columns = [
        *(runs[name].to_numpy() for name in _NUMERIC_DTYPES),
        np.diff(offsets).astype(np.int32),
    ]
    compress = zstandard.ZstdCompressor().compress
    payloads = [
        compress(
            b"".join(
                [
                    *(column[start:end] for column in columns),
                    data[offsets[start] : offsets[end]],
                ]
            )
        )
        for start, end in pairwise(lengths_to_offsets(counts))
    ]
    return pa.record_batch(
        {"bucket": bucket_ids, "runs": counts.astype(np.int32), "payload": payloads}
    )


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Deserialize blocks into tables of runs, combining multiple blocks per table."""
    dtypes = [*_NUMERIC_DTYPES.values(), np.int32]
    decompress = zstandard.ZstdDecompressor().decompress
    field_offsets = lengths_to_offsets(
        [np.dtype(dtype).itemsize for dtype in dtypes]
    ).tolist()
    for batch in batches:
        for rows in slices_by_size(batch["runs"].to_numpy(), UNPACKED_RUNS):
            blocks = list(
                zip(
                    batch["runs"][rows].to_pylist(),
                    map(decompress, batch["payload"][rows].to_pylist()),
                )
            )
            *columns, lengths = (
                np.frombuffer(
                    b"".join(
                        payload[num_runs * start : num_runs * end]
                        for num_runs, payload in blocks
                    ),
                    dtype,
                )
                for dtype, (start, end) in zip(dtypes, pairwise(field_offsets))
            )
            data = np.frombuffer(
                b"".join(
                    payload[num_runs * field_offsets[-1] :]
                    for num_runs, payload in blocks
                ),
                np.uint8,
            )
            yield pa.table(
                [*columns, binary_array(data, lengths_to_offsets(lengths))],
                [*_NUMERIC_DTYPES, "content"],
            )
