"""Running totals and row numbers over groups of any size.

A window sorts each group in a single task. These operators split each group into ordered *blocks*, run the
window per block, and combine only one total per block across the group. A block is any integer that is
non-decreasing in the sort order: the leading bits of a hash, ``page div 4096``, or ``assign_range_blocks``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.session import materialize


def assign_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``_block`` by range partitioning on ``order_by`` into blocks of roughly equal size.

    The range boundaries are sampled, so the result is materialized to give every consumer the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_block", F.spark_partition_id())
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount_expr: str,
    output_col: str,
    total_col: str | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Add ``output_col`` with the inclusive cumulative sum of ``amount_expr``, a non-null SQL expression.

    ``total_col`` optionally adds a column with the group total. Null keys form their own groups.
    If ``block`` is omitted, the block boundaries are sampled from the data.
    """
    return with_running_totals(
        df,
        keys,
        order_by,
        {output_col: amount_expr},
        {total_col: output_col} if total_col else {},
        block,
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount_exprs: Mapping[str, str],
    total_cols: Mapping[str, str],
    block: Column | None = None,
) -> DataFrame:
    """Add one running total per entry of ``amount_exprs``, as in ``with_running_total``.

    ``total_cols`` maps each group total column to the running total whose final value it holds.
    """
    blocked_df = (
        assign_range_blocks(df, [*keys, *order_by])
        if block is None
        else df.withColumn("_block", block)
    )
    blocked_df = blocked_df.withColumn("_group", F.struct(*keys) if keys else F.lit(0))
    cross_block_window = "OVER (PARTITION BY _group ORDER BY _block)"
    offsets_df = (
        blocked_df.groupBy("_block", "_group")
        .agg(
            *[
                F.expr(f"sum({expr}) AS _sum_{name}")
                for name, expr in amount_exprs.items()
            ]
        )
        .selectExpr(
            "_block",
            "_group",
            *[
                f"sum(_sum_{name}) {cross_block_window} - _sum_{name} AS _before_{name}"
                for name in amount_exprs
            ],
            *[
                f"sum(_sum_{name}) OVER (PARTITION BY _group) AS _total_{name}"
                for name in amount_exprs
            ],
        )
    )
    block_window = f"PARTITION BY _block, _group ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    output_exprs = [
        f"_before_{name} + sum({expr}) OVER ({block_window}) AS {name}"
        for name, expr in amount_exprs.items()
    ]
    output_exprs += [
        f"_total_{name} AS {total_col}" for total_col, name in total_cols.items()
    ]
    return blocked_df.join(offsets_df, ["_block", "_group"]).selectExpr(
        *df.columns, *output_exprs
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    size_col: str | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group, and optionally ``size_col`` with its size."""
    return with_running_total(df, keys, order_by, "1", output_col, size_col, block)


def build_dense_codes(df: DataFrame, column: str, code_col: str) -> DataFrame:
    """Build a dictionary encoding of ``column``: its distinct non-null values, coded from 0 in ascending order."""
    distinct_df = df.select(column).filter(f"{column} IS NOT NULL").distinct()
    return with_row_number(distinct_df, [], [column], code_col).withColumn(
        code_col, F.expr(f"{code_col} - 1")
    )
