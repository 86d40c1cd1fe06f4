"""Learned binary codes for vectors, and multi-index hashing of these codes."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from gleanery.llm.arrays import lengths_to_offsets, concat_ranges

CODE_BITS = 64
# Maximum number of buckets a query probes per table, and maximum width in bits of a shard's bucket key.
MAX_PROBES, KEY_BITS = 1 << 13, 16
ROTATION_ITERATIONS = 20


@dataclass(frozen=True)
class ItqEncoder:
    """Iterative quantization (Gong and Lazebnik, 2011): encodes the signs of rotated principal components.

    Items are first augmented with an extra coordinate that gives them all the maximum norm. This reduces maximum
    inner product search to nearest neighbour search by distance, which is what the codes preserve.
    """

    longest: float
    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float, seed: int = 0) -> ItqEncoder:
        points = _lift_to_unit_sphere(sample / max_norm)
        centre = points.mean(axis=0)
        points -= centre
        components = np.linalg.eigh(points.T @ points)[1][:, ::-1][:, :CODE_BITS]
        reduced = points @ components
        rotation = _nearest_rotation(
            np.random.default_rng(seed).normal(size=(components.shape[1], CODE_BITS))
        )
        for _ in range(ROTATION_ITERATIONS):
            rotation = _nearest_rotation(reduced.T @ np.sign(reduced @ rotation))
        return cls(max_norm, centre, components @ rotation)

    def item_codes(self, vectors: np.ndarray) -> np.ndarray:
        return self._codes(vectors / self.longest)

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        return self._codes(
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True).clip(np.finfo(float).tiny)
        )

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        return (
            np.packbits(
                (_lift_to_unit_sphere(vectors) - self.centre) @ self.projection > 0,
                axis=1,
            )
            .view(np.uint64)
            .ravel()
        )


class Substring(NamedTuple):
    """``width`` bits of a code, starting at bit ``shift``. Its table is probed within Hamming distance ``reach``."""

    shift: int
    width: int
    reach: int

    def is_near(self, diff_bits: np.ndarray) -> np.ndarray:
        return (
            np.bitwise_count(diff_bits >> self.shift & (1 << self.width) - 1)
            <= self.reach
        )


def plan_substrings(radius: int, num_codes: int) -> list[Substring]:
    """Choose substrings so that probing finds every code within ``radius`` (Norouzi, Punjani and Fleet, 2012).

    A budget of ``radius + 1`` bits is split among the substrings. By the pigeonhole principle, a code within the
    radius differs from the query by less than the budget in at least one substring, so probing each table up to
    its budget minus one misses nothing. Substrings are about ``log2(num_codes)`` bits wide to keep buckets small,
    unless that requires too many probes. If the radius covers all codes, a single empty substring is enough.
    """
    if radius >= CODE_BITS:
        return [Substring(0, 0, CODE_BITS)]
    for num_substrings in itertools.count(
        max(2, round(CODE_BITS / math.log2(num_codes + 256)))
    ):
        bit_ranges, budgets = (
            np.array_split(np.arange(total), num_substrings)
            for total in (CODE_BITS, radius + 1)
        )
        if (
            sum(
                math.comb(len(bit_ranges[0]), num_flips)
                for num_flips in range(len(budgets[0]))
            )
            <= MAX_PROBES
        ):
            break
    return [
        Substring(int(bits[0]), len(bits), len(budget) - 1)
        for bits, budget in zip(bit_ranges, budgets)
        if len(budget)
    ]


def bit_flip_masks(width: int, max_flips: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``max_flips`` bits set, in ascending order of popcount."""
    bit_combinations = (
        bits
        for num_flips in range(min(max_flips, width) + 1)
        for bits in itertools.combinations(range(width), num_flips)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_combinations])


class TableShard:
    """One shard of the hash table for the last of ``substrings``: codes that share its first ``prefix_bits`` bits."""

    def __init__(
        self, codes: np.ndarray, substrings: Sequence[Substring], prefix_bits: int
    ):
        self._codes, (*self._earlier, self._own) = codes, substrings
        suffix_bits = self._own.width - prefix_bits
        self._prefix_mask = (1 << prefix_bits) - 1 << self._own.shift + suffix_bits
        self._key_bits = min(suffix_bits, KEY_BITS)
        self._rows = np.argsort(self._bucket(codes), kind="stable")
        self._sizes = np.bincount(self._bucket(codes), minlength=1 << self._key_bits)
        self._starts, self._flips = lengths_to_offsets(self._sizes), bit_flip_masks(
            self._key_bits, self._own.reach
        )
        self._flipped = np.bitwise_count(self._flips)

    def within_radius(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return this table's matches within ``radius`` bits of ``code``, excluding rows an earlier table finds."""
        max_flips = (
            self._own.reach
            - int((code ^ self._codes[0]) & self._prefix_mask).bit_count()
        )
        probed_buckets = self._bucket(code) ^ self._flips[self._flipped <= max_flips]
        rows = self._rows[
            concat_ranges(self._starts[probed_buckets], self._sizes[probed_buckets])
        ]
        diff_bits = self._codes[rows] ^ code
        is_match = (np.bitwise_count(diff_bits) <= radius) & self._own.is_near(
            diff_bits
        )
        for substring in self._earlier:
            is_match &= ~substring.is_near(diff_bits)
        return rows[is_match]

    def _bucket(self, codes: np.ndarray | np.uint64) -> np.ndarray:
        return (codes >> self._own.shift & (1 << self._key_bits) - 1).astype(np.int64)


def _lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(1 - (vectors**2).sum(axis=1), 0))]
    )


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    left, _, right = np.linalg.svd(matrix, full_matrices=False)
    return left @ right
