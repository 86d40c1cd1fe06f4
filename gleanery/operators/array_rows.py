"""Row-wise NumPy computations on large array columns, such as the samples of an audio clip."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.session import PYTHON_BATCH_BYTES

# Output is flushed once it reaches this size, regardless of how many rows an input batch expands to.
BATCH_BYTES = PYTHON_BATCH_BYTES


def map_arrays(
    df: DataFrame,
    inputs: Sequence[str],
    compute: Callable[..., Iterable[tuple]],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Call ``compute`` on each row's ``inputs`` and emit one row per yielded tuple, along with the ``keep`` columns.

    Inputs are SQL expressions. Array values are passed as NumPy arrays, with floats upcast to float64, and
    results may contain vectors and matrices. No shuffle is involved.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def build_batch(
        batch: pa.RecordBatch, source_indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        passthrough = batch.select(keep).take(source_indices)
        columns = [
            _to_arrow(values, field.type)
            for values, field in zip(zip(*rows), arrow_schema)
        ]
        return pa.record_batch(
            [*passthrough.columns, *columns], names=[*keep, *arrow_schema.names]
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows, buffered_bytes = [], [], 0
            for index, values in enumerate(zip(*batch.columns[len(keep) :])):
                for row in compute(*map(_from_arrow, values)):
                    source_indices.append(index)
                    rows.append(row)
                    buffered_bytes += sum(map(_estimate_bytes, row))
                    if buffered_bytes >= BATCH_BYTES:
                        yield build_batch(batch, source_indices, rows)
                        source_indices, rows, buffered_bytes = [], [], 0
            if rows:
                yield build_batch(batch, source_indices, rows)

    selected = df.selectExpr(
        *keep, *[f"{expr} AS _input_{i}" for i, expr in enumerate(inputs)]
    )
    return selected.mapInArrow(
        process_batches, StructType([*selected.schema[: len(keep)], *result_schema])
    )


def _estimate_bytes(value: object) -> int:
    return len(value) if isinstance(value, bytes) else getattr(value, "nbytes", 8)


def _from_arrow(value: pa.Scalar) -> object:
    if not (value.is_valid and isinstance(value, pa.ListScalar)):
        return value.as_py()
    values = value.values.to_numpy(zero_copy_only=False)
    return values.astype(np.float64) if values.dtype == np.float32 else values


def _to_arrow(values: Sequence, data_type: pa.DataType) -> pa.Array:
    if not pa.types.is_list(data_type):
        return pa.array(values).cast(data_type, safe=False)
    offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, _to_arrow(np.concatenate(values), data_type.value_type)
    )
