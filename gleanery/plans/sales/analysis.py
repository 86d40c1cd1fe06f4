"""Diagnostics for daily monetary time series: stationarity, autocorrelation and growth."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.diagnostics import (
    autocorrelation,
    dickey_fuller_test,
    unit_root_p_value,
)
from gleanery.operators.series import (
    day_ordered_window,
    filter_by_coverage,
    series_window,
    with_difference,
)
from gleanery.operators.statistics import fit_exponential_array
from gleanery.plans.sales.evaluation import baseline_forecast, residual_profile


def compute_stationarity(
    series: DataFrame, keys: Sequence[str], min_days: int = 61
) -> DataFrame:
    """Run a Dickey-Fuller test on the level and first difference of each series with at least ``min_days`` days."""
    variants = (
        _to_cents_with_diffs(series, keys)
        .selectExpr("*", f"count(*) {series_window(keys)} AS days")
        .filter(f"days >= {min_days:d}")
        .selectExpr(
            *keys,
            "day",
            "stack(2, 'level', value, 'difference', change) AS (variant, value)",
        )
    )
    return dickey_fuller_test(variants.filter("value IS NOT NULL"), [*keys, "variant"])


def compute_residual_unit_roots(
    series: DataFrame, keys: Sequence[str], alpha: float, min_days: int = 61
) -> DataFrame:
    """Run a Dickey-Fuller test on the baseline residuals, including imputed ones, and their first differences.

    ``is_stationary`` is true when the p-value is below the significance level ``alpha``.
    """
    cents_df = _to_cents_with_diffs(series, keys).drop("change")
    variants = (
        residual_profile(cents_df, baseline_forecast(cents_df, keys), keys)
        .selectExpr("*", f"count(residual) {series_window(keys)} AS days")
        .filter(f"days >= {min_days:d}")
        .selectExpr(
            *keys,
            "day",
            "stack(2, 'level', residual, 'difference', first_diff) AS (variant, value)",
        )
    )
    test_results = dickey_fuller_test(
        variants.filter("value IS NOT NULL"), [*keys, "variant"]
    )
    p_values_df = test_results.drop("critical_value", "is_stationary").withColumn(
        "p_value", unit_root_p_value("statistic")
    )
    return p_values_df.withColumn("is_stationary", F.col("p_value") < alpha)


def compute_diff_autocorrelation(
    series: DataFrame, keys: Sequence[str], lags: int = 40
) -> DataFrame:
    """Compute the autocorrelations of each series' first differences, to guide lag selection."""
    diffs = _to_cents_with_diffs(series, keys).selectExpr(
        *keys, "day", "change AS value"
    )
    return autocorrelation(diffs.filter("value IS NOT NULL"), keys, lags)


def fit_cumulative_growth(
    series: DataFrame, keys: Sequence[str], start: date, end: date
) -> DataFrame:
    """Fit an exponential curve to each running total that stays positive from ``start`` to ``end``."""
    return (
        filter_by_coverage(series, keys, start, end)
        .filter(f"day BETWEEN DATE'{start}' AND DATE'{end}'")
        .selectExpr(
            *keys, "day", f"round(sum(value) {day_ordered_window(keys)}, 2) AS total"
        )
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(struct(day, total))).total AS totals"))
        .filter("array_min(totals) > 0")
        .withColumn("fit", fit_exponential_array("totals"))
        .selectExpr(
            *keys,
            "fit.*",
            "element_at(totals, -1) AS actual_last",
            "fit.a * exp(fit.b * size(totals)) AS fitted_last",
        )
        .selectExpr("*", "actual_last - fitted_last AS difference")
    )


def _to_cents_with_diffs(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert to whole cents before differencing, so equal daily changes are not separated by floating-point error."""
    return with_difference(
        series.withColumn("value", F.expr("rint(value * 100)")), keys, "value", "change"
    )
