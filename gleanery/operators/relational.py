"""Shared relational helpers for schema casting, unions, joins and deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of ``schema``, in order. Fails on a missing column or an invalid value."""
    fields = StructType.fromDDL(schema)
    return df.selectExpr(
        *[
            f"cast(`{f.name}` as {f.dataType.simpleString()}) AS `{f.name}`"
            for f in fields
        ]
    )


def concat_tables(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` using null-safe equality.

    Also use this to join a per-group aggregate back to its rows. Each side gets its own shuffle,
    which adaptive query execution needs in order to split a skewed key; a window cannot split one.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``, SQL expressions that must leave no ties."""
    return _deduplicate_by_order(df, keys, order_by, "min_by")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``."""
    return _deduplicate_by_order(df, keys, order_by, "max_by")


def _deduplicate_by_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    # Aggregate instead of using a ranking window, so each task shuffles one row per key regardless of skew.
    value_cols = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    row = F.expr(
        f"{agg_func}(struct({value_cols}), struct({', '.join(order_by)})) AS _row"
    )
    return df.groupBy(*keys).agg(row).select(*keys, "_row.*")


def keep_latest(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the rows with the maximum ``version_col`` for each key, including ties."""
    latest = df.groupBy(*keys).agg(F.max(version_col).alias(version_col))
    return join_null_safe(df, latest, [*keys, version_col], "left_semi")


def update_from_lookup(
    df: DataFrame, lookup: DataFrame, key: str, join_expr: Column
) -> DataFrame:
    """Update rows from ``lookup`` where ``join_expr`` equals its unique ``key``, like SQL ``UPDATE ... FROM``.

    Unmatched rows keep their values. Non-key lookup columns missing from ``df`` are added, null where unmatched.
    """
    value_cols = [name for name in lookup.columns if name != key]
    packed_lookup = lookup.select(
        F.col(key).alias("_key"), F.struct(*value_cols).alias("_new")
    )
    updates = {
        name: F.expr(
            f"if(_key IS NULL, {name if name in df.columns else 'NULL'}, _new.{name})"
        )
        for name in value_cols
    }
    return (
        df.join(packed_lookup, join_expr == F.col("_key"), "left")
        .withColumns(updates)
        .drop("_key", "_new")
    )
