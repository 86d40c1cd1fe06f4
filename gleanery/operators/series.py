"""Daily time series in long format: the key columns, ``day`` and ``value``.

Raw rows are first aggregated to one row per key and day, so window size is bounded by the date range
rather than the raw row count. A single mistyped year can still stretch a series to millions of days,
so memory-intensive work runs on blocks from ``assign_overlapping_blocks``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import finite_or_null
from gleanery.session import get_shuffle_partitions


def series_window(keys: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {', '.join(keys)})"


def day_ordered_window(keys: Sequence[str], frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY day {frame})"


def build_daily_series(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    amount: str,
    days_per_partition: int | None = None,
) -> DataFrame:
    """Sum finite amounts per key and day, rounded to cents, filling gaps within each key's date range with 0.

    If ``days_per_partition`` is set, an extra pass counts the days to size partitions to at most that many on average.
    """
    cents = F.coalesce(F.round(F.sum(finite_or_null(amount) * 100)), F.lit(0.0))
    daily = (
        df.dropna(subset=[*keys, day])
        .groupBy(*keys, F.expr(f"{day} AS start"))
        .agg(cents.alias("cents"))
    )
    next_start = f"lead(start) OVER (PARTITION BY {', '.join(keys)} ORDER BY start)"
    num_partitions = get_shuffle_partitions(daily)
    if days_per_partition:
        spans = (
            df.dropna(subset=[*keys, day])
            .groupBy(*keys)
            .agg(F.expr(f"datediff(max({day}), min({day})) + 1 AS n"))
        )
        num_series, total_days = spans.selectExpr(
            "count(*)", "coalesce(sum(n), 0)"
        ).first()
        num_partitions = max(
            num_partitions, min(num_series, math.ceil(total_days / days_per_partition))
        )
    return (
        daily.repartition(num_partitions, *keys)
        .selectExpr("*", f"coalesce(datediff({next_start}, start), 1) AS days")
        .selectExpr("*", "explode(sequence(0, days - 1)) AS offset")
        .selectExpr(
            *keys,
            "date_add(start, offset) AS day",
            "if(offset = 0, cents / 100, 0D) AS value",
        )
    )


def filter_by_coverage(
    series: DataFrame, keys: Sequence[str], start: date, end: date
) -> DataFrame:
    """Keep all rows of each series that covers every day from ``start`` to ``end``."""
    covers_range = f"min(day) {series_window(keys)} <= DATE'{start}' AND max(day) {series_window(keys)} >= DATE'{end}'"
    return (
        series.withColumn("_covers", F.expr(covers_range))
        .filter("_covers")
        .drop("_covers")
    )


def extend_horizon(
    series: DataFrame, keys: Sequence[str], end: date, fill: float | None = None
) -> DataFrame:
    """Extend each series through ``end`` with rows flagged ``is_future`` whose values are set to ``fill``."""
    value_cols = [name for name in series.columns if name not in (*keys, "day")]
    is_last = f"lead(day) {day_ordered_window(keys)} IS NULL"
    return (
        series.selectExpr(
            "*", f"if({is_last}, greatest(datediff(DATE'{end}', day), 0), 0) AS _days"
        )
        .selectExpr("*", "explode(sequence(0, _days)) AS _ahead")
        .selectExpr(
            *keys,
            "date_add(day, _ahead) AS day",
            *[
                f"if(_ahead = 0, {name}, {'NULL' if fill is None else fill}) AS {name}"
                for name in value_cols
            ],
            "_ahead > 0 AS is_future",
        )
    )


def assign_overlapping_blocks(
    series: DataFrame, position: str, block_size: int, overlap: str
) -> DataFrame:
    """Assign rows to a ``block`` of ``block_size`` positions, and copy the preceding ``overlap`` rows into each block.

    ``is_own`` is false for the copies. ``position`` and ``overlap`` are integer SQL expressions.
    """
    primary_block = f"floor(({position}) / {block_size})"
    blocks = series.selectExpr(
        "*",
        f"explode(sequence({primary_block}, floor(({position} + {overlap}) / {block_size}))) AS block",
    )
    return blocks.selectExpr("*", f"block = {primary_block} AS is_own")


def with_lags(
    series: DataFrame, keys: Sequence[str], value: str, lags: Mapping[str, int]
) -> DataFrame:
    """Add a lagged ``value`` column for each entry of ``lags``, which maps column names to row offsets."""
    return series.selectExpr(
        "*",
        *[
            f"lag({value}, {k}) {day_ordered_window(keys)} AS {name}"
            for name, k in lags.items()
        ],
    )


def with_difference(
    series: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    return series.withColumn(
        output_col, F.expr(f"{value} - lag({value}) {day_ordered_window(keys)}")
    )


def with_rolling_stats(
    series: DataFrame, keys: Sequence[str], value: str, rows: int
) -> DataFrame:
    """Add ``rolling_mean`` and ``rolling_std``, null unless the trailing window has ``rows`` non-null values."""
    window = day_ordered_window(keys, f"ROWS {rows - 1} PRECEDING")
    return series.selectExpr(
        "*",
        f"if(count({value}) {window} = {rows}, avg({value}) {window}, NULL) AS rolling_mean",
        f"if(count({value}) {window} = {rows}, stddev_samp({value}) {window}, NULL) AS rolling_std",
    )


def decompose(series: DataFrame, keys: Sequence[str], period: int) -> DataFrame:
    """Decompose ``value`` additively into ``trend``, ``seasonal`` and ``remainder``.

    The trend is a centred moving average over one period, and the seasonal component is the mean detrended
    value of each phase, shifted to sum to zero. Series shorter than two periods are dropped.
    """
    half_period = period // 2
    full_window = series_window(keys)
    # An even period has no middle day, so its window is one day longer and both endpoints get half weight.
    endpoint_sum = f"(lag(value, {half_period}) {day_ordered_window(keys)} + lead(value, {half_period}) {day_ordered_window(keys)})"
    window_sum = f"sum(value) {day_ordered_window(keys, f'ROWS BETWEEN {half_period} PRECEDING AND {half_period} FOLLOWING')}"
    phase_window = series_window([*keys, f"pmod(unix_date(day), {period})"])
    return (
        series.selectExpr(
            "*",
            f"count(*) {full_window} AS _days",
            f"({window_sum} - {0 if period % 2 else 0.5}D * {endpoint_sum}) / {period} AS trend",
        )
        .filter(f"_days >= {2 * period}")
        .selectExpr(
            "*",
            f"avg(value - trend) {phase_window} AS _mean",
            f"count(*) {phase_window} AS _rows",
        )
        .selectExpr(
            "*", f"_mean - sum(_mean / _rows) {full_window} / {period} AS seasonal"
        )
        .selectExpr(
            *series.columns,
            "trend",
            "seasonal",
            "value - trend - seasonal AS remainder",
        )
    )
