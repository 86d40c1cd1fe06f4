"""Helpers to add result columns to a caller's DataFrame, regardless of its existing column names."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.draws import random_fraction
from gleanery.llm.arrays import slices_by_size
from gleanery.session import setting, materialize_parquet

# Number of characters or list elements a task processes at a time. Its arrays use tens of bytes per element.
SLICE_SIZE = 1 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB instead of the default 64 MB, unless the session already sets a size."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def map_slices(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply ``func``, which returns one value per row, to size-bounded slices of a string or array column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_func = (
                pc.list_value_length
                if pa.types.is_list(batch.type)
                else pc.binary_length
            )
            for row_slice in slices_by_size(
                length_func(batch).fill_null(0).to_numpy(), slice_size
            ):
                yield func(batch[row_slice])

    # The optimizer would inline a deterministic UDF into every filter and expression that uses its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(column)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct expression as a column."""
    temp_col = _temp_column_name(df)
    return _flatten_struct(df.withColumn(temp_col, struct_col), temp_col)


def left_join_results(
    df: DataFrame, results_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of ``results_df``, which must have at most one row per key, onto ``df``.

    ``join_keys`` maps each key column of ``results_df`` to an expression over ``df``. The join is null-safe. Each
    side gets its own shuffle, which lets adaptive query execution split a skewed key.
    """
    df = df.withColumn(
        key_col := _temp_column_name(df),
        F.struct(*[expr.alias(name) for name, expr in join_keys.items()]),
    )
    result_col = _temp_column_name(df)
    packed_df = results_df.select(
        F.struct(*join_keys).alias(key_col),
        F.struct(*results_df.drop(*join_keys).columns).alias(result_col),
    )
    return _flatten_struct(
        df.join(packed_df, key_col, "left").drop(key_col), result_col
    )


def bounded_sample(df: DataFrame, id_col: str, max_rows: int, seed: int) -> DataFrame:
    """Materialize the ``max_rows`` rows (or all, if fewer) with the smallest seeded hash of the unique ``id_col``.

    Rows are pre-filtered by a hash threshold, so all partitions combined emit little more than the sample.
    """
    sample_key = random_fraction(seed, "sample", id_col)
    fraction = (max_rows + 8 * math.sqrt(max_rows) + 32) / max(df.count(), 1)
    return materialize_parquet(
        df.filter(sample_key < fraction).orderBy(sample_key, id_col).limit(max_rows)
    )


def store_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Run ``materialize_parquet`` and free the shuffle files immediately instead of at a later garbage collection."""
    with setting(
        df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    ):
        return materialize_parquet(df)


def quoted_columns(df: DataFrame) -> list[str]:
    """Return all column names backtick-quoted, so they are safe to select even if they contain dots."""
    return [f"`{name.replace('`', '``')}`" for name in df.columns]


def _temp_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))


def _flatten_struct(df: DataFrame, name: str) -> DataFrame:
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)
