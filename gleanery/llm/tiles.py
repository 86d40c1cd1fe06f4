"""Executor-side helpers for ``near_duplicates``: compare the nodes in each tile by sketch, then verify exactly.

A *tile* holds one or two parts of an LSH bucket. Each row carries its ``tile``, its own ``part`` and the ``partner``
part. Candidate pairs never leave a task: it outputs only nodes or edges, fewer than its input rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gleanery.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from gleanery.llm.hyperminhash import (
    NUM_REGISTERS,
    may_reach_similarity,
    register_matrix,
    shingle_sets,
)

# A candidate pair matches in at least this many bands, so each node can skip its largest buckets.
MIN_BANDS = 3
# A node's bands are stored as a bitmask in a single integer.
MAX_BANDS = 64
# Maximum probability that a pair exactly at the similarity threshold matches in fewer than MIN_BANDS bands.
FALSE_NEGATIVE_RATE = 1e-6


@dataclass(frozen=True)
class Likeness:
    """Texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 30 <= self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent between 30 and 100."
            )

    @property
    def banding(self) -> tuple[int, int]:
        """The band count and registers per band, using the longest bands that satisfy ``FALSE_NEGATIVE_RATE``."""
        for band_size in range(16, 0, -1):
            num_bands, match_prob = (
                min(NUM_REGISTERS // band_size, MAX_BANDS),
                (self.min_percent / 100) ** band_size,
            )
            if (
                sum(
                    math.comb(num_bands, n)
                    * match_prob**n
                    * (1 - match_prob) ** (num_bands - n)
                    for n in range(MIN_BANDS)
                )
                <= FALSE_NEGATIVE_RATE
            ):
                break
        return num_bands, band_size

    def is_reached(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.min_percent * (size_sum - overlap)


def promising_rows(tiles: pa.Table, likeness: Likeness) -> pa.Table:
    """Return the rows whose sketches put them in at least one candidate pair within their tile."""
    is_candidate = np.zeros(len(tiles), bool)
    for row, candidates in _find_candidate_pairs(tiles, likeness):
        is_candidate[row] = is_candidate[candidates] = True
    return tiles.filter(is_candidate)


def confirmed_links(tiles: pa.Table, likeness: Likeness) -> pa.Table:
    """Verify candidate pairs exactly and return ``(src, dst)`` label edges that span each connected component."""
    _, first_rows, text_ids = np.unique(
        tiles["node"].to_numpy(), return_index=True, return_inverse=True
    )
    shingles, offsets = shingle_sets(
        tiles["text"].take(first_rows).combine_chunks(), likeness.shingle_words
    )
    starts = offsets[text_ids]
    sizes = np.diff(offsets)[text_ids]
    labels, label_ids = np.unique(tiles["label"].to_numpy(), return_inverse=True)
    roots = np.arange(len(labels))
    shingle_mask = np.zeros(len(shingles), bool)
    for row, candidates in _find_candidate_pairs(tiles, likeness):
        candidates = candidates[roots[label_ids[candidates]] != roots[label_ids[row]]]
        row_shingles = shingles[starts[row] :][: sizes[row]]
        shingle_mask[row_shingles] = True
        overlap = segment_sums(
            shingle_mask[
                shingles[concat_ranges(starts[candidates], sizes[candidates])]
            ],
            lengths_to_offsets(sizes[candidates]),
        )
        shingle_mask[row_shingles] = False
        if len(
            matches := candidates[
                likeness.is_reached(overlap, sizes[candidates] + sizes[row])
            ]
        ):
            roots[np.isin(roots, roots[label_ids[matches]])] = roots[label_ids[row]]
    return pa.table({"src": labels, "dst": labels[roots]}).filter(
        roots != np.arange(len(labels))
    )


def _find_candidate_pairs(
    tiles: pa.Table, likeness: Likeness
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with the indices of its candidate matches on the other side of its tile.

    Candidates have a different label and pass both the overlap upper bound and the sketch estimate. A pair that
    also collides in one of its ``earlier_bands`` is skipped, because that band's bucket handles it.
    """
    columns = (
        "tile",
        "label",
        "part",
        "partner",
        "n_shingles",
        "outward",
        "earlier_bands",
    )
    tile, label, part, partner, sizes, max_overlap, earlier_bands = (
        tiles[column].to_numpy() for column in columns
    )
    registers, (num_bands, band_size) = (
        register_matrix(tiles["registers"].combine_chunks()),
        likeness.banding,
    )
    band_keys = registers[:, : num_bands * band_size].copy().view(f"S{2 * band_size}")
    is_earlier = (earlier_bands[:, None] >> np.arange(num_bands) & 1).astype(bool)
    order = np.argsort(tile)
    for tile_rows in np.split(order, np.flatnonzero(np.diff(tile[order])) + 1):
        left = tile_rows[part[tile_rows] <= partner[tile_rows]]
        right = tile_rows[part[tile_rows] >= partner[tile_rows]]
        for row in left:
            candidates = right[
                (label[right] != label[row])
                & ((part[right] != part[row]) | (right > row))
            ]
            candidates = candidates[
                likeness.is_reached(
                    np.minimum(max_overlap[candidates], max_overlap[row]),
                    sizes[candidates] + sizes[row],
                )
            ]
            if earlier_bands[row]:
                candidates = candidates[
                    ~(
                        (band_keys[candidates] == band_keys[row])
                        & is_earlier[candidates]
                        & is_earlier[row]
                    ).any(1)
                ]
            if len(candidates):
                size_ratios = sizes[candidates] / sizes[row]
                candidates = candidates[
                    may_reach_similarity(
                        likeness.min_percent / 100,
                        registers[row],
                        registers[candidates],
                        size_ratios,
                    )
                ]
            if len(candidates):
                yield row, candidates
