"""Element-wise sum of small per-row arrays over a DataFrame, the aggregation step of iterative model fitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_arrays(
    blocks: DataFrame, compute: Callable[..., np.ndarray], zero: np.ndarray
) -> np.ndarray:
    """Call ``compute`` on each row's values, passed as Arrow scalars, and sum the resulting arrays.

    ``zero`` sets the shape and dtype (int64 or float64). Each partition is summed locally and Spark combines the
    partial sums, so the driver collects one array regardless of partition count. Integer sums are order-independent.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (compute(*row) for batch in batches for row in zip(*batch.columns)), zero
        ).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"place": nonzero_indices, "amount": partial_sum[nonzero_indices]}
        )

    partial_sums = blocks.mapInArrow(
        sum_partition,
        f"place bigint, amount {'bigint' if zero.dtype == np.int64 else 'double'}",
    )
    sums = partial_sums.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    total = zero.copy()
    total.flat[sums["place"].to_numpy()] = sums["amount"].to_numpy()
    return total
