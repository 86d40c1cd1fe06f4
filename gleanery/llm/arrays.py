"""Vectorized NumPy and Arrow helpers for processing batches of texts without per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch: text ``i`` is ``vocabulary[codes[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to 0, and unsigned sums wrap on overflow."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding the last row, is less than ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string or binary array. Nulls are treated as empty."""
    _, offsets, data = (
        strings := strings.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from data and offsets; the inverse of ``string_buffers``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is stable across processes."""
    data, offsets = string_buffers(strings)
    positions = concat_ranges(1, np.diff(offsets)).view(np.uint64)
    return mix64(
        segment_sums(mix64((positions << 8 | data) * 0x9E3779B97F4A7C15), offsets)
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on runs of ASCII whitespace (space and code points 9 to 13) and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != encoded.dictionary.index("").as_py()
    return EncodedWords(
        encoded.dictionary,
        codes[is_word],
        lengths_to_offsets(segment_sums(is_word, word_lists.offsets.to_numpy())),
    )


def ngram_windows(
    values: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return the values at each of the ``size`` positions across all sliding windows, and the window count per text.

    ``values`` has one entry per word. A text with at least one but fewer than ``size`` words has a single
    window, right-padded with zeros.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    padded = np.insert(values, np.repeat(offsets[1:], size - 1), 0)
    starts = concat_ranges(offsets[:-1] + np.arange(len(lengths)) * (size - 1), counts)
    return (padded[position:][starts] for position in range(size)), counts


def ngram_codes(
    words: EncodedWords, size: int, per_text: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a collision-free integer code for each n-gram from ``ngram_windows``, and the n-gram count per text.

    Identical n-grams share a code. With ``per_text``, n-grams from different texts never do.
    """
    columns, counts = ngram_windows(words.codes + 1, words.offsets, size)
    base = len(words.vocabulary) + 1
    codes = (
        lengths_to_segment_ids(counts) if per_text else np.zeros(counts.sum(), np.int64)
    )
    for column in columns:
        if (int(codes.max(initial=0)) + 1) * base >= 1 << 63:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * base + column
    return codes, counts
