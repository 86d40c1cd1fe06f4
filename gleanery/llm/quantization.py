"""Compress embeddings to a few bytes with product quantization (Jégou, Douze and Schmid, 2011).

Vectors are mapped to an integer grid and split into subvectors. Each subvector is replaced by the index of the nearest
centroid in its subspace's codebook. The codebooks are trained on all vectors with Lloyd's algorithm. Each partition
builds cover trees over its rows once; each iteration traverses them and emits only one sum and count per centroid.
Vectors are never shuffled, and because all sums are integers, the result is independent of partitioning.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from gleanery.llm.arrays import binary_array
from gleanery.llm.cover_tree import CoverTree
from gleanery.llm.embeddings import as_matrix, is_valid_vector, filter_valid_vectors
from gleanery.operators.array_sums import sum_arrays
from gleanery.session import materialize
from gleanery.sources.tables import create_lookup_table
from gleanery.sources.warehouse import Warehouse

# Maximum number of vectors per cover tree. A tree never spans Arrow batches, so the batch size also limits it.
ROWS_PER_TREE = 1 << 15

_MODEL_SCHEMA = "dimensions int, scale double, shape array<int>, entries array<bigint>"


@dataclass(frozen=True)
class QuantizationGrid:
    """Maps a vector of length ``dimensions`` to ``parts`` integer subvectors, quantizing values as ``floor(scale * x)``.

    Vectors are zero-padded if their length is not divisible by ``parts``. Values are clipped so that squared
    distances fit in 64 bits: to about ±46,000 for 64 dimensions at the default scale.
    """

    dimensions: int
    parts: int
    scale: float

    def cut(self, vectors: pa.ListArray) -> np.ndarray:
        """Quantize and split vectors into an array of shape ``(parts, num_vectors, subvector_dim)``."""
        limit = math.isqrt((1 << 61) // (self.dimensions + 1))
        subvector_dim = -(-self.dimensions // self.parts)
        values = (
            np.floor(as_matrix(vectors, self.dimensions) * self.scale)
            .clip(-limit, limit)
            .astype(np.int64)
        )
        padded = np.pad(
            values, ((0, 0), (0, subvector_dim * self.parts - self.dimensions))
        )
        return (
            padded.reshape(len(vectors), self.parts, subvector_dim)
            .swapaxes(0, 1)
            .copy()
        )


@dataclass(frozen=True)
class Codebooks:
    """Centroids on a ``grid``, stored in ``entries`` with shape ``(parts, num_centroids, subvector_dim)``."""

    grid: QuantizationGrid
    entries: np.ndarray

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> Codebooks:
        dimensions, scale, shape, entries = warehouse.read(name).first()
        return cls(
            QuantizationGrid(dimensions, shape[0], scale),
            np.array(entries, np.int64).reshape(shape),
        )

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Save the codebooks as a single-row table. They are required to decode stored codes."""
        row = (
            self.grid.dimensions,
            float(self.grid.scale),
            self.entries.shape,
            self.entries.ravel(),
        )
        warehouse.write(
            name, create_lookup_table(warehouse.spark, [row], _MODEL_SCHEMA)
        )

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Replace ``embedding`` with ``code`` and ``error`` for new rows, in one pass without a shuffle.

        Rows whose embedding is non-finite or does not match the fitted dimensions are dropped; duplicates are kept.
        Returns no rows if the codebooks are empty.
        """
        valid_df = vectors.drop("code", "error").filter(
            is_valid_vector(self.grid.dimensions)
        )
        return _encode(_build_cover_trees(valid_df, self.grid), self.entries)

    def decode(self, code: Column) -> Column:
        """Reconstruct the vector for a code, using the midpoint of each grid cell."""

        def lookup_centroid(codebook: Column, part_index: Column) -> Column:
            return codebook[
                F.conv(F.hex(F.substring(code, part_index + 1, 1)), 16, 10).cast("int")
            ]

        midpoints = (self.entries + 0.5) / self.grid.scale
        codebooks = F.from_json(
            F.lit(json.dumps(midpoints.tolist())), "array<array<array<float>>>"
        )
        return F.slice(
            F.flatten(F.transform(codebooks, lookup_centroid)), 1, self.grid.dimensions
        )


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    iterations: int = 6,
    scale: float = 4096,
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks and replace ``embedding`` with ``code`` (one byte per subvector) and squared ``error`` in grid units.

    Only rows that pass ``filter_valid_vectors`` are used, including duplicates. Empty input returns no rows and empty
    codebooks. Centroids are initialized from the rows with the lowest ``vec_id`` (nulls last, ties broken by
    embedding), so having fewer rows than ``entries`` yields fewer centroids. Each subvector is assigned to the nearest
    centroid, with ties going to the lowest index. Each centroid is updated to the floor of its cluster's mean, or left
    unchanged if the cluster is empty.
    """
    if not 0 < entries <= 256:
        raise ValueError(
            "A part's code is one byte, so a codebook has from 1 to 256 entries."
        )
    rows, _, dimensions = filter_valid_vectors(vectors.drop("code", "error"))
    grid = QuantizationGrid(dimensions, parts, scale)
    seed_df = (
        rows.select("vec_id", "embedding")
        .orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
    )
    codebooks = grid.cut(seed_df.toArrow()["embedding"].combine_chunks())
    trees_df = materialize(_build_cover_trees(rows, grid))
    for _ in range(iterations):
        codebooks = _update_centroids(trees_df, codebooks)
    return _encode(trees_df, codebooks), Codebooks(grid, codebooks)


def _build_cover_trees(rows: DataFrame, grid: QuantizationGrid) -> DataFrame:
    """Return one row per block of vectors, with passthrough columns in ``others`` and one tree per subspace in ``trees``."""
    packed_df = rows.select(
        F.struct("*").dropFields("embedding").alias("others"), "embedding"
    )

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(start, ROWS_PER_TREE)
            for batch in batches
            for start in range(0, len(batch), ROWS_PER_TREE)
        ):
            trees = [
                CoverTree.build(points).to_bytes()
                for points in grid.cut(block["embedding"])
            ]
            passthrough = pa.ListArray.from_arrays([0, len(block)], block["others"])
            yield pa.record_batch({"others": passthrough, "trees": [trees]})

    passthrough_type = ArrayType(packed_df.schema["others"].dataType)
    return packed_df.mapInArrow(
        build_trees,
        StructType()
        .add("others", passthrough_type)
        .add("trees", ArrayType(BinaryType())),
    )


def _update_centroids(trees_df: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm for all subspaces at once."""

    def compute_cluster_totals(trees: pa.ListScalar) -> np.ndarray:
        return np.stack(
            [
                CoverTree.from_bytes(tree).totals(codebook)
                for tree, codebook in zip(trees.as_py(), codebooks)
            ]
        )

    zero = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
    sums, counts = np.split(
        sum_arrays(trees_df.select("trees"), compute_cluster_totals, zero), [-1], axis=2
    )
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _encode(trees_df: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passthrough, trees in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            nearest = [
                CoverTree.from_bytes(tree).nearest(codebook)
                for tree, codebook in zip(trees.as_py(), codebooks)
            ]
            assignments, errors = np.stack(nearest, axis=2)
            codes = binary_array(
                assignments.astype(np.uint8).ravel(),
                np.arange(len(assignments) + 1) * len(codebooks),
            )
            yield pa.record_batch(
                [passthrough.values, codes.cast(pa.binary()), errors.sum(axis=1)],
                names=schema.names,
            )

    row_type = trees_df.schema["others"].dataType.elementType
    schema = (
        StructType()
        .add("others", row_type)
        .add("code", BinaryType())
        .add("error", LongType())
    )
    return trees_df.mapInArrow(encode_batches, schema).select(
        "others.*", "code", "error"
    )
