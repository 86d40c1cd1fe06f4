"""Exact, linearly interpolated quantiles.

Positions are computed without floating point, so a quantile that falls on a value equals that value,
and integer or decimal input gives an exact decimal result. This matters when values are later
compared with the quantile.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.ordering import with_running_total

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    block: Column | None = None,
) -> DataFrame:
    """Return one row per group with a quantile column per entry of ``levels``. Nulls are ignored.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This function ranks them
    across tasks instead, so a group may be as large as the table. For discrete values such as integers,
    pass a ``block`` expression to avoid sampling the block boundaries.
    """
    counts_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(F.expr("count(*) AS _copies"))
    )
    ranked_df = with_running_total(
        counts_df, keys, [value_col], "_copies", "_upto", "_size", block
    )
    neighbors_df = ranked_df.groupBy(*keys).agg(
        F.expr("max(_size) AS _size"),
        *map(F.expr, _neighbor_aggregates(value_col, levels)),
    )
    return neighbors_df.selectExpr(*keys, *_interpolation_exprs(levels))


def clamp_to_quantile_blocks(
    df: DataFrame, keys: Sequence[str], value_col: str, level: float, block: Column
) -> DataFrame:
    """Return ``(keys, value_col)`` with each group's values clamped to the one or two blocks containing its quantile.

    The quantile is unchanged, but ``exact_quantiles`` has few distinct values left to rank. The
    keys must not be null, and ``df`` is scanned twice.
    """
    non_null_df = df.filter(f"{value_col} IS NOT NULL")
    partition_by = f"PARTITION BY {', '.join(keys)}"
    numerator, denominator = _quantile_position(level)
    bounds_df = (
        non_null_df.groupBy(*keys, block.alias("_block"))
        .agg(
            F.expr("count(*) AS _copies"),
            F.min(value_col).alias("_low"),
            F.max(value_col).alias("_high"),
        )
        .selectExpr("*", f"sum(_copies) OVER ({partition_by} ORDER BY _block) AS _upto")
        .selectExpr("*", f"sum(_copies) OVER ({partition_by}) AS _size")
        .filter(
            f"_upto > {numerator} div {denominator} AND _upto - _copies <= ({numerator} + {denominator - 1}) div {denominator}"
        )
        .groupBy(*keys)
        .agg(F.min("_low").alias("_low"), F.max("_high").alias("_high"))
    )
    clamp_expr = f"least(greatest({value_col}, _low), _high) AS {value_col}"
    return non_null_df.join(bounds_df.hint("shuffle_hash"), list(keys)).selectExpr(
        *keys, clamp_expr
    )


def with_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, levels: Mapping[str, float]
) -> DataFrame:
    """Add each group's quantiles to all of its rows using window functions.

    Use this only for groups of bounded size, such as the days of a time series. It needs no shuffle when
    the rows are already partitioned by ``keys``.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}"
    ranked_df = df.selectExpr(
        "*",
        f"row_number() OVER ({partition_by} ORDER BY {value_col} NULLS LAST) AS _upto",
        f"count({value_col}) OVER ({partition_by}) AS _size",
    )
    neighbors_df = ranked_df.selectExpr(
        "*", *_neighbor_aggregates(value_col, levels, f"OVER ({partition_by})")
    )
    return neighbors_df.selectExpr(*df.columns, *_interpolation_exprs(levels))


def _neighbor_aggregates(
    value_col: str, levels: Mapping[str, float], over_clause: str = ""
) -> Iterator[str]:
    """Yield SQL aggregates for the values on either side of each quantile's position."""
    for name, level in levels.items():
        numerator, denominator = _quantile_position(level)
        for side, rounding_offset in {"below": 0, "above": denominator - 1}.items():
            yield f"min(if(_upto > ({numerator} + {rounding_offset}) div {denominator}, {value_col}, NULL)) {over_clause} AS _{side}_{name}"


def _interpolation_exprs(levels: Mapping[str, float]) -> Iterator[str]:
    for name, level in levels.items():
        numerator, denominator = _quantile_position(level)
        scale = len(str(denominator)) - 1
        fraction = f"cast({numerator} % {denominator} * 1E-{scale}BD as decimal({scale + 1},{scale}))"
        yield f"_below_{name} + (_above_{name} - _below_{name}) * {fraction} AS {name}"


def _quantile_position(level: float) -> tuple[str, int]:
    """Return the quantile's 0-based position within a group as a SQL numerator and a power-of-ten denominator."""
    if not 0 <= level <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {level}")
    exact_level = Decimal(str(level))
    denominator = 10 ** -exact_level.as_tuple().exponent
    return f"{int(exact_level * denominator)}L * (_size - 1)", denominator
