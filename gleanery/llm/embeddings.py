"""Helpers to read the ``embedding`` column as matrices, for operators that make many passes over all vectors."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.vectors import all_finite

# Below this many values, task startup overhead exceeds the cost of one pass over the data.
MIN_VALUES_PER_TASK = 1 << 19


class ValidVectors(NamedTuple):
    """The ``rows`` whose embedding has only finite values and the most common length, and their ``count``."""

    rows: DataFrame
    count: int
    dimensions: int


def filter_valid_vectors(vectors_df: DataFrame) -> ValidVectors:
    """Drop embeddings that are null or empty, contain a null, NaN or infinity, or are not of the most common length.

    Ties between equally common lengths go to the largest. If no embedding is valid, ``dimensions`` is 0.
    """
    length_counts_df = (
        vectors_df.filter(all_finite("embedding"))
        .groupBy(F.size("embedding").alias("dimensions"))
        .count()
    )
    count, dimensions = length_counts_df.select(
        F.max(F.struct("count", "dimensions"))
    ).first()[0] or (0, 0)
    num_partitions = max(1, math.ceil(count * dimensions / MIN_VALUES_PER_TASK))
    return ValidVectors(
        vectors_df.filter(is_valid_vector(dimensions)).coalesce(num_partitions),
        count,
        dimensions,
    )


def is_valid_vector(dimensions: int, column: str = "embedding") -> Column:
    return all_finite(column) & (F.size(column) == dimensions)


def as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert valid embeddings to a float64 matrix with one row per vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), dimensions)
    )
