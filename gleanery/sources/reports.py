"""Run SQL reports maintained by analysts."""

from __future__ import annotations

from collections.abc import Mapping
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession


def run_report(
    spark: SparkSession,
    sql: str | Traversable,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL query given as a string or as the ``Path`` of a file.

    Reference tables as ``{table}`` and parameters as ``:parameter``. Spark binds the parameters,
    so their values are never interpolated into the query text.
    """
    query = sql if isinstance(sql, str) else sql.read_text(encoding="utf-8")
    return spark.sql(query, args=dict(parameters or {}), **tables)
