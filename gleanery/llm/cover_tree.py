"""A cover tree over one block of integer points, for Lloyd's assignment step (Lang and Schubert, 2023).

Each node is a ball centred on one of its points. Its children cover it with smaller balls: the first shares the
parent's centre, and no centre lies within an earlier child's cover radius. The tree is built and traversed
breadth-first, one whole level at a time.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

from gleanery.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

# Ratio of a parent's radius to its children's cover radius, and the maximum size of a node that is not split.
SHRINK, LEAF_POINTS = 1.3, 16
# Distances are rounded square roots, so a centroid is pruned only if it exceeds the bound by this relative tolerance.
_TOLERANCE = 1e-9
_MAX_DISTANCE = np.iinfo(np.int64).max


class Assignment(NamedTuple):
    """Centroid assignments for whole ``nodes`` and for individually compared points, whose indices are ``places``."""

    nodes: np.ndarray
    node_entries: np.ndarray
    places: np.ndarray
    place_entries: np.ndarray


class CoverTree(NamedTuple):
    """Node ``i`` holds ``points[starts[i] : starts[i] + sizes[i]]``, all within ``radii[i]`` of the first point.

    Nodes are numbered in level order. ``children`` holds each node's child count, ``sums`` the sum of each node's
    points, and ``rows`` each point's index in the input.
    """

    points: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    children: np.ndarray
    radii: np.ndarray
    sums: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """Build a tree from one or more points. Any number of duplicate points share a single node of radius 0."""
        rows, levels = np.arange(len(points)), []
        centre_distances = np.sqrt(squared_norms(points - points[0]))
        starts = np.array([0])
        sizes = np.array([len(points)])
        while len(starts):
            radii = np.maximum.reduceat(
                centre_distances[rows[concat_ranges(starts, sizes)]],
                lengths_to_offsets(sizes)[:-1],
            )
            split_nodes = np.flatnonzero((sizes > LEAF_POINTS) & (radii > 0))
            positions = concat_ranges(starts[split_nodes], sizes[split_nodes])
            parents = np.repeat(split_nodes, sizes[split_nodes])
            centres = _assign_centres(
                points, rows[positions], parents, radii / SHRINK, centre_distances
            )
            child_order = np.argsort(centres, kind="stable")
            rows[positions] = rows[positions[child_order]]
            child_starts = np.flatnonzero(np.diff(centres[child_order], prepend=-1))
            levels.append(
                (
                    starts,
                    sizes,
                    np.bincount(parents[child_starts], minlength=len(starts)),
                    radii,
                )
            )
            starts = positions[child_starts]
            sizes = np.diff(child_starts, append=len(positions))
        starts, sizes, child_counts, radii = map(np.concatenate, zip(*levels))
        prefix_sums = np.cumulative_sum(points[rows], axis=0, include_initial=True)
        return cls(
            points[rows],
            rows,
            starts,
            sizes,
            child_counts,
            radii,
            prefix_sums[starts + sizes] - prefix_sums[starts],
        )

    def assign(self, centroids: np.ndarray) -> Assignment:
        """Assign every point to its nearest centroid, breaking ties by lowest index.

        By the triangle inequality, a centroid can be pruned if it is more than two radii further from a node's
        centre than the nearest one. A node with one candidate left is resolved; other nodes pass their candidates
        on to their children.
        """
        first_children = 1 + lengths_to_offsets(self.children)
        nodes = np.array([0])
        candidates = np.zeros((1, len(centroids)), bool)
        assignments = []
        # Deduplicate the centroids, since ties go to the first occurrence.
        candidates[0, np.unique(centroids, axis=0, return_index=True)[1]] = True
        while len(nodes):
            sq_distances = _squared_distances(
                self.points[self.starts[nodes]], centroids, candidates
            )
            distances = np.sqrt(sq_distances)
            candidates &= (
                distances
                <= ((distances.min(axis=1) + 2 * self.radii[nodes]) * (1 + _TOLERANCE))[
                    :, None
                ]
            )
            is_resolved = (candidates.sum(axis=1) == 1) | (self.radii[nodes] == 0)
            child_counts = np.where(is_resolved, 0, self.children[nodes])
            unresolved_leaf_sizes = np.where(
                is_resolved | (child_counts > 0), 0, self.sizes[nodes]
            )
            positions = concat_ranges(self.starts[nodes], unresolved_leaf_sizes)
            point_sq_distances = _squared_distances(
                self.points[positions],
                centroids,
                candidates[lengths_to_segment_ids(unresolved_leaf_sizes)],
            )
            assignments.append(
                (
                    nodes[is_resolved],
                    sq_distances[is_resolved].argmin(axis=1),
                    positions,
                    point_sq_distances.argmin(axis=1),
                )
            )
            nodes = concat_ranges(first_children[nodes], child_counts)
            candidates = candidates[lengths_to_segment_ids(child_counts)]
        return Assignment(*map(np.concatenate, zip(*assignments)))

    def totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return the sum of each centroid's points, followed by their count. Resolved nodes use precomputed sums."""
        assignment = self.assign(centroids)
        node_totals = np.column_stack(
            [self.sums[assignment.nodes], self.sizes[assignment.nodes]]
        )
        point_totals = np.column_stack(
            [self.points[assignment.places], np.ones_like(assignment.places)]
        )
        centroid_ids = np.append(assignment.node_entries, assignment.place_entries)
        sorted_totals = np.vstack([node_totals, point_totals])[
            np.argsort(centroid_ids.astype(np.uint8), kind="stable")
        ]
        prefix_sums = np.cumulative_sum(sorted_totals, axis=0, include_initial=True)
        return np.diff(
            prefix_sums[
                lengths_to_offsets(np.bincount(centroid_ids, minlength=len(centroids)))
            ],
            axis=0,
        )

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid and the squared distance to it, in input order."""
        assignment = self.assign(centroids)
        centroid_ids = np.empty(len(self.points), np.int64)
        sizes = self.sizes[assignment.nodes]
        centroid_ids[concat_ranges(self.starts[assignment.nodes], sizes)] = np.repeat(
            assignment.node_entries, sizes
        )
        centroid_ids[assignment.places] = assignment.place_entries
        input_order = np.argsort(self.rows)
        return (
            centroid_ids[input_order],
            squared_norms(self.points - centroids[centroid_ids])[input_order],
        )

    def to_bytes(self) -> bytes:
        """Serialize all arrays, downcasting integer arrays to the smallest dtype that fits."""
        stream = io.BytesIO()
        for array in self:
            is_integer = array.dtype.kind == "i"
            np.save(
                stream,
                (
                    array.astype(np.min_scalar_type(-1 - np.abs(array).max()))
                    if is_integer
                    else array
                ),
            )
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        stream = io.BytesIO(data)
        arrays = (np.load(stream) for _ in cls._fields)
        return cls(
            *(
                array.astype(np.int64) if array.dtype.kind == "i" else array
                for array in arrays
            )
        )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _assign_centres(
    points: np.ndarray,
    rows: np.ndarray,
    parents: np.ndarray,
    cover_radii: np.ndarray,
    centre_distances: np.ndarray,
) -> np.ndarray:
    """Return the index into ``rows`` of each row's new centre, updating ``centre_distances`` in place.

    All parent nodes are processed at once: in each, the first uncovered point becomes a centre and is assigned
    the uncovered points within the cover radius.
    """
    uncovered = np.arange(len(rows))
    centres = np.empty(len(rows), np.int64)
    while len(uncovered):
        is_first = np.diff(parents[uncovered], prepend=-1) > 0
        centres[uncovered] = uncovered[is_first][np.cumsum(is_first) - 1]
        distances = np.sqrt(
            squared_norms(points[rows[uncovered]] - points[rows[centres[uncovered]]])
        )
        centre_distances[rows[uncovered]] = distances
        uncovered = uncovered[distances > cover_radii[parents[uncovered]]]
    return centres


def _squared_distances(
    points: np.ndarray, centroids: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the exact point-by-centroid squared distance matrix, computing only the pairs set in ``candidates``."""
    sq_distances, (point_ids, centroid_ids) = np.full(
        candidates.shape, _MAX_DISTANCE
    ), np.nonzero(candidates)
    sq_distances[candidates] = squared_norms(
        points.take(point_ids, axis=0) - centroids.take(centroid_ids, axis=0)
    )
    return sq_distances
