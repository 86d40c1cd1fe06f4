"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

The covariance matrix is never formed. Vectors are stored in blocks; each pass centres every block ``X`` and computes
``X.T @ (X @ Q)`` for a tall-and-skinny matrix ``Q``, and Spark sums the products. ``subspace`` chooses each ``Q``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.embeddings import as_matrix, is_valid_vector, filter_valid_vectors
from gleanery.llm.frames import map_slices
from gleanery.llm.subspace import leading_eigenpairs
from gleanery.operators.array_sums import sum_arrays
from gleanery.session import materialize
from gleanery.sources.tables import create_lookup_table
from gleanery.sources.warehouse import Warehouse, log_metrics

# Components with less than this fraction of the leading component's variance contain only rounding error.
MIN_VARIANCE = 1e-12

_MODEL_SCHEMA = """
    count bigint, mean array<double>, components array<array<double>>, variances array<double>,
    total_variance double, identity_error double"""


@dataclass(frozen=True)
class WhiteningModel:
    """The ``mean`` of ``count`` vectors and their ``components``, one per column, in order of descending ``variances``.

    ``identity_error`` is the maximum deviation of the whitened covariance from the identity, over all fitted vectors.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        components: int = 32,
        max_passes: int = 1000,
        seed: int = 0,
    ) -> WhiteningModel:
        """Fit on every row that passes ``filter_valid_vectors``, including duplicates.

        Variances are population variances. Zero-variance directions cannot be whitened, so a table with few
        dimensions or distinct vectors yields fewer components, and an empty one yields none. When variances are
        tied, any orthonormal basis of their subspace may be returned.
        """
        valid_df, count, dimensions = filter_valid_vectors(vectors.select("embedding"))
        if not count:
            return cls(0, np.empty(0), np.empty((0, 0)), np.empty(0))
        mean = _mean(valid_df)
        blocks = materialize(_pack_blocks(valid_df, dimensions))

        def centre_block(length: pa.Scalar, values: pa.BinaryScalar) -> np.ndarray:
            itemsize = values.as_buffer().size // (length.as_py() * dimensions)
            return (
                np.frombuffer(values.as_buffer(), f"f{itemsize}").reshape(
                    -1, dimensions
                )
                - mean
            )

        def multiply_by_covariance(basis: np.ndarray) -> np.ndarray:
            products = sum_arrays(
                blocks,
                lambda *block: (x := centre_block(*block)).T @ (x @ basis),
                np.zeros(basis.shape),
            )
            return products / count

        eigenpairs = leading_eigenpairs(
            multiply_by_covariance, dimensions, components, max_passes, seed
        )
        has_variance = eigenpairs.values > MIN_VARIANCE * eigenpairs.values[0]
        eigenvectors = eigenpairs.vectors[:, has_variance]
        variances = eigenpairs.values[has_variance]

        def compute_moments(*block: pa.Scalar) -> np.ndarray:
            whitened = (x := centre_block(*block)) @ (eigenvectors / np.sqrt(variances))
            return np.append(whitened.T @ whitened, np.vdot(x, x))

        moments = (
            sum_arrays(blocks, compute_moments, np.zeros(len(variances) ** 2 + 1))
            / count
        )
        error = float(
            np.abs(moments[:-1] - np.eye(len(variances)).ravel()).max(initial=0)
        )
        log_metrics(
            "whitening",
            vectors=count,
            passes=eigenpairs.passes,
            residual=eigenpairs.residual,
            identity_error=error,
        )
        return cls(count, mean, eigenvectors, variances, float(moments[-1]), error)

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> WhiteningModel:
        (record,) = warehouse.read(name).toArrow().to_pylist()
        mean = np.array(record["mean"])
        variances = np.array(record["variances"])
        components = np.reshape(record["components"], (len(mean), len(variances)))
        return cls(
            **record | {"mean": mean, "components": components, "variances": variances}
        )

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Save the model as a single-row table, so that new vectors can be whitened into the same space."""
        record = vars(self) | {"components": self.components.tolist()}
        warehouse.write(
            name,
            create_lookup_table(
                warehouse.spark, [tuple(record.values())], _MODEL_SCHEMA
            ),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Keep rows with a finite embedding of the fitted length and add ``whitened``, with one value per component."""
        mean = self.mean
        projection = self.components / np.sqrt(self.variances)

        def whiten(embeddings: pa.ListArray) -> pa.ListArray:
            return _to_list_array(
                (as_matrix(embeddings, len(mean)) - mean) @ projection
            )

        valid_df = vectors.filter(is_valid_vector(len(mean)))
        return valid_df.withColumn(
            "whitened", map_slices(F.col("embedding"), whiten, "array<double>")
        )

    def restore(self, rows: DataFrame) -> DataFrame:
        """Invert ``apply``: add ``restored``, the closest reconstruction of the embedding from the components.

        On the fitted rows, the mean squared reconstruction error equals the unexplained variance. Rows whose
        ``whitened`` is not one finite value per component are dropped; if there are no components, all rows are.
        """
        mean = self.mean
        inverse_projection = (self.components * np.sqrt(self.variances)).T

        def reconstruct(whitened: pa.ListArray) -> pa.ListArray:
            return _to_list_array(
                as_matrix(whitened, len(inverse_projection)) @ inverse_projection + mean
            )

        valid_df = rows.filter(is_valid_vector(len(inverse_projection), "whitened"))
        return valid_df.withColumn(
            "restored", map_slices(F.col("whitened"), reconstruct, "array<double>")
        )


def with_exact_deviation(rows: DataFrame, count: int) -> DataFrame:
    """Add ``deviation`` to ``count`` equal-length bigint vectors: the sum of ``(count * x - sum of all x) ** 2``.

    The result is null if it, or any per-dimension sum, overflows a bigint.
    """
    exploded = rows.select(F.posexplode("embedding"))
    sums = (
        exploded.groupBy("pos")
        .agg(F.try_sum("col").alias("total"))
        .toArrow()
        .sort_by("pos")["total"]
    )
    (quotient, remainder), has_overflowed = (
        np.divmod(sums.fill_null(0).to_numpy(), count),
        sums.null_count > 0,
    )

    def compute_deviations(embeddings: pa.ListArray) -> pa.Array:
        x = embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
        exact, approx = (
            ((count * (matrix - quotient) - remainder) ** 2).sum(axis=1)
            for matrix in (x, x.astype(np.float64))
        )
        return pa.array(
            exact, mask=has_overflowed | (approx > 1.5 * 2**63) | (exact < 0)
        )

    return rows.withColumn(
        "deviation", map_slices(F.col("embedding"), compute_deviations, "bigint")
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _mean(rows: DataFrame) -> np.ndarray:
    """Return each dimension's mean, clamped to its min and max so that a constant dimension centres to exactly 0."""
    exploded = rows.selectExpr(
        "posexplode(cast(embedding as array<double>)) AS (dimension, x)"
    )
    means = exploded.groupBy("dimension").agg(
        F.expr("least(greatest(avg(x), min(x)), max(x)) AS mean")
    )
    return means.toArrow().sort_by("dimension")["mean"].to_numpy()


def _pack_blocks(rows: DataFrame, dimensions: int) -> DataFrame:
    """Pack each Arrow batch into one row: its ``length`` and its ``values`` as bytes, in float32 when lossless."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch["embedding"], dimensions)
            values = (
                downcast
                if np.array_equal(downcast := matrix.astype(np.float32), matrix)
                else matrix
            )
            yield pa.record_batch(
                {"length": [len(values)], "values": [values.tobytes()]}
            )

    return rows.mapInArrow(pack, "length bigint, values binary")
