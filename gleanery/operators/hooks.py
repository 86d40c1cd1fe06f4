"""Apply user-supplied code, such as a decoder or a model, to a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructType

from gleanery.functions.binding import ColumnOrName
from gleanery.operators.array_rows import BATCH_BYTES

Model = Callable[[list], Sequence]


def map_records(
    df: DataFrame,
    column: str,
    transform: Callable[[Any], Iterable[Mapping[str, Any]]],
    schema: str,
) -> DataFrame:
    """Replace ``column`` with the zero or more rows that ``transform`` returns for each of its values.

    If ``transform`` raises, the value produces one row with the message in ``error`` and nulls in the other
    new columns, so one bad record does not fail the job. Results are emitted as soon as they fill a batch.
    """
    result_schema = StructType.fromDDL(schema).add("error", StringType())
    arrow_type = to_arrow_type(result_schema)
    result_cols = result_schema.names

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough, source_indices, results, buffered_bytes = (
                batch.drop_columns([column]),
                [],
                [],
                0,
            )
            for index, value in enumerate(batch[column]):
                try:
                    rows = pa.array(list(transform(value.as_py())), arrow_type)
                except Exception as error:
                    rows = pa.array(
                        [{"error": f"{type(error).__name__}: {error}"}], arrow_type
                    )
                source_indices += [index] * len(rows)
                results.append(rows)
                buffered_bytes += rows.nbytes
                if buffered_bytes >= BATCH_BYTES or index == batch.num_rows - 1:
                    repeated = [
                        values.take(pa.array(source_indices, pa.int32()))
                        for values in passthrough.columns
                    ]
                    columns = [*repeated, *pa.concat_arrays(results).flatten()]
                    yield pa.record_batch(
                        columns, names=[*passthrough.column_names, *result_cols]
                    )
                    source_indices, results, buffered_bytes = [], [], 0

    return df.mapInArrow(
        transform_batches, StructType([*df.drop(column).schema, *result_schema])
    )


def batch_predict(
    df: DataFrame,
    input_col: ColumnOrName,
    load_model: Callable[[], Model],
    output_col: str,
    data_type: str,
    batch_size: int = 1024,
) -> DataFrame:
    """Add ``output_col`` with the model's prediction for each value of ``input_col``.

    ``load_model`` runs once per task. The model receives lists of at most ``batch_size`` values and returns
    one result per value. Arrays are passed as NumPy arrays. Null inputs skip the model and produce null.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    @F.arrow_udf(data_type)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = None
        for batch in batches:
            results = [None] * len(batch)
            non_null_indices = pc.indices_nonzero(batch.is_valid())
            for start in range(0, len(non_null_indices), batch_size):
                if model is None:
                    model = load_model()
                indices = non_null_indices[start : start + batch_size]
                outputs = model(
                    batch.take(indices).to_numpy(zero_copy_only=False).tolist()
                )
                for index, output in zip(indices.to_pylist(), outputs, strict=True):
                    results[index] = output
            yield pa.array(results, arrow_type)

    # A model may be expensive or nondeterministic, so the optimizer must not duplicate the call.
    return df.withColumn(output_col, predict.asNondeterministic()(input_col))
