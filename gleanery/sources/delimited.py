"""Read and write European-style CSV: semicolon delimiters, doubled quotes and optional decimal commas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from gleanery.operators.relational import concat_tables

DAY_FIRST_TIMESTAMP_FORMAT = "dd/MM/yyyy HH:mm:ss"
# Enough decimal places to represent the smallest double.
_PLAIN_NUMBER_FORMAT = "0.0" + "#" * 340


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: str,
    sep: str = ";",
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files that each have a header row and an optional byte-order mark (BOM).

    A header that does not match ``schema`` is an error. Enable ``multiline`` only if quoted values may
    contain line breaks, because multiline files are not splittable.
    """
    return spark.read.csv(
        paths,
        schema=schema,
        sep=sep,
        header=True,
        escape='"',
        multiLine=multiline,
        enforceSchema=False,
    )


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ";",
    decimal_comma: bool = False,
    stamp_format: str | None = None,
    max_rows: int = 0,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a new directory of CSV files, each with a header and at most ``max_rows`` rows (0 for no limit)."""
    fractional_cols = [
        field.name for field in df.schema if isinstance(field.dataType, FractionalType)
    ]
    df = df.withColumns(
        {
            name: _format_plain_decimal(
                f"string(`{name}`)", "," if decimal_comma else "."
            )
            for name in fractional_cols
        }
    )
    writer = df.write.option("maxRecordsPerFile", max_rows)
    if stamp_format:
        writer = writer.options(
            timestampFormat=stamp_format, timestampNTZFormat=stamp_format
        )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(
        path,
        sep=sep,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_export(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    sep: str = ";",
    decimal_comma: bool = False,
    stamp_format: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read files written by ``write_csv`` with the same options, and cast the columns to ``schema``."""

    def cast_field(field: StructField) -> Column:
        column = F.col(f"`{field.name}`")
        if decimal_comma and isinstance(field.dataType, FractionalType):
            column = F.translate(column, ",", ".")
        elif stamp_format and isinstance(
            field.dataType, (TimestampType, TimestampNTZType)
        ):
            column = F.to_timestamp_ntz(column, F.lit(stamp_format))
        return column.cast(field.dataType).alias(field.name)

    string_schema = ", ".join(f"`{name}` string" for name in schema.names)
    # Spark's partition discovery supports only one root path per read.
    roots = paths if partition_by and not isinstance(paths, str) else [paths]
    raw_df = concat_tables(
        *(read_csv(spark, root, string_schema, sep, multiline=True) for root in roots)
    )
    return raw_df.select(*map(cast_field, schema))


def _format_plain_decimal(string_expr: str, decimal_sep: str) -> Column:
    """Format a number without scientific notation, which Spark uses for values of ten million or more."""
    plain_expr = f"if(contains({string_expr}, 'E'), format_number(double({string_expr}), '{_PLAIN_NUMBER_FORMAT}'), {string_expr})"
    return F.expr(f"replace({plain_expr}, '.', '{decimal_sep}')")
