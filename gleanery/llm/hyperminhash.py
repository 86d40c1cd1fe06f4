"""HyperMinHash sketches (Yu and Weber, 2020) of the word shingles of texts.

Each shingle is hashed into one of ``NUM_REGISTERS`` buckets. A 16-bit register summarizes each bucket's minimum
hash by its number of leading zeros and the ``MANTISSA_BITS`` bits after the first set bit.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gleanery.llm.arrays import (
    EncodedWords,
    binary_array,
    hash_strings,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    split_words,
    string_buffers,
    segment_sums,
    ngram_codes,
    ngram_windows,
)

NUM_REGISTERS = 256
MANTISSA_BITS = 10
# Marks the register of an empty bucket that was filled from another bucket during densification.
DENSIFIED_FLAG = 1 << 15
# A pair is pruned if its estimate is this many standard errors below the similarity threshold.
MARGIN_STANDARD_ERRORS = 5

SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, registers binary"

# Register collision probability for two unrelated sets of equal size, multiplied by 2 ** MANTISSA_BITS.
_COLLISION_RATE = 0.169919487
# For each bucket, a fixed pseudorandom order in which to probe the other buckets when it is empty.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(1, NUM_REGISTERS**2 + 1, dtype=np.uint64)).reshape(
        NUM_REGISTERS, -1
    )
).astype(np.uint8)


def sketch_texts(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return each text's distinct shingle count, a fingerprint of its shingle set, and its registers."""
    words = split_words(pc.ascii_lower(texts))
    hash_sets = _hash_shingles(words, shingle_words)
    sizes = np.array([len(shingles) for shingles in hash_sets])
    hashes = np.concatenate(hash_sets)
    fingerprints = np.column_stack(
        [
            segment_sums(half, lengths_to_offsets(sizes))
            for half in (hashes, mix64(hashes))
        ]
    )
    exact_sizes = pa.array(
        map(len, _distinct_per_text(*ngram_codes(words, shingle_words))), pa.int64()
    )
    columns = [
        exact_sizes,
        _matrix_to_binary(fingerprints),
        _matrix_to_binary(_build_registers(hashes, sizes)),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_shingles", "fingerprint", "registers"]
    )


def shingle_hashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return the hashes of each text's distinct shingles, as lists of signed integers."""
    hash_sets = _hash_shingles(split_words(pc.ascii_lower(texts)), shingle_words)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, hash_sets))),
        np.concatenate(hash_sets).view(np.int64),
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as exact zero-based ids (not hashes), and the per-text offsets."""
    code_sets = _distinct_per_text(
        *ngram_codes(split_words(pc.ascii_lower(texts)), shingle_words)
    )
    return np.unique(np.concatenate(code_sets), return_inverse=True)[
        1
    ], lengths_to_offsets(list(map(len, code_sets)))


def have_equal_shingles(
    left: pa.Array, right: pa.Array, shingle_words: int
) -> pa.Array:
    """Return whether each pair of texts has identical ``shingle_sets``."""
    shingles, offsets = shingle_sets(pa.concat_arrays([left, right]), shingle_words)
    id_sets = np.split(shingles, offsets[1:-1])
    return pa.array(map(np.array_equal, id_sets, id_sets[len(left) :]), pa.bool_())


def register_matrix(registers: pa.Array) -> np.ndarray:
    return string_buffers(registers)[0].view(np.uint16).reshape(-1, NUM_REGISTERS)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, size_ratio: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's collision-corrected Jaccard estimate and the number of buckets it is based on."""
    num_occupied = _count_flags_per_sketch((left & right) < DENSIFIED_FLAG)
    num_matching = _count_flags_per_sketch((left == right) & (left < DENSIFIED_FLAG))
    collision_prob = (
        _COLLISION_RATE / 2**MANTISSA_BITS * 4 * size_ratio / (1 + size_ratio) ** 2
    )
    return (num_matching / num_occupied - collision_prob) / (
        1 - collision_prob
    ), num_occupied


def may_reach_similarity(
    threshold: float, left: np.ndarray, right: np.ndarray, size_ratio: np.ndarray
) -> np.ndarray:
    """Return a mask of the sketch pairs that may reach ``threshold`` and so need an exact comparison."""
    estimate, num_occupied = estimate_jaccard(left, right, size_ratio)
    margin = (
        MARGIN_STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / num_occupied)
        + 1 / num_occupied
    )
    return (estimate >= threshold - margin) & (
        np.minimum(size_ratio, 1 / size_ratio) >= threshold - 1e-9
    )


def _hash_shingles(words: EncodedWords, shingle_words: int) -> list[np.ndarray]:
    window_columns, counts = ngram_windows(
        hash_strings(words.vocabulary)[words.codes], words.offsets, shingle_words
    )
    return _distinct_per_text(
        mix64(
            reduce(
                lambda acc, word_hashes: acc * 0x9E3779B97F4A7C15 + word_hashes,
                window_columns,
            )
        ),
        counts,
    )


def _build_registers(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    # A double represents 52 hash bits exactly as a fraction, and its exponent then gives the leading zero count.
    min_hashes = np.ones((len(sizes), NUM_REGISTERS))
    buckets = lengths_to_segment_ids(sizes) * NUM_REGISTERS + (
        hashes & NUM_REGISTERS - 1
    ).view(np.int64)
    np.minimum.at(
        min_hashes.ravel(), buckets, (hashes >> 12 | 1).view(np.int64) * 2.0**-52
    )
    fraction, exponent = np.frexp(min_hashes)
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = (
        np.clip(-exponent, 0, (DENSIFIED_FLAG >> MANTISSA_BITS) - 1) << MANTISSA_BITS
        | mantissa
    ).astype(np.uint16)
    # Densify the sketch (Shrivastava, 2017), or LSH bands of empty buckets would collide across all short texts.
    is_filled = min_hashes < 1
    text_ids, empty_buckets = np.nonzero(~is_filled & (sizes > 0)[:, None])
    for donors in _DENSIFICATION_ORDER.T:
        if not len(text_ids):
            break
        has_donor = is_filled[text_ids, donors[empty_buckets]]
        registers[text_ids[has_donor], empty_buckets[has_donor]] = (
            registers[text_ids[has_donor], donors[empty_buckets[has_donor]]]
            | DENSIFIED_FLAG
        )
        text_ids = text_ids[~has_donor]
        empty_buckets = empty_buckets[~has_donor]
    return registers


def _distinct_per_text(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    offsets = lengths_to_offsets(counts)
    for segment in np.split(values, offsets[1:-1]):
        segment.sort()
    is_first = np.concatenate([[True], values[1:] != values[:-1], [True]])
    is_first[offsets] = True
    is_first = is_first[: len(values)]
    return np.split(values[is_first], np.cumsum(segment_sums(is_first, offsets))[:-1])


def _count_flags_per_sketch(flags: np.ndarray) -> np.ndarray:
    return (
        np.bitwise_count(np.packbits(flags).view(np.uint64))
        .reshape(-1, NUM_REGISTERS // 64)
        .sum(axis=1, dtype=int)
    )


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix[0].nbytes
    ).cast(pa.binary())
