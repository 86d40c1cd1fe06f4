"""Residual correction: adjust a base forecast by forecasting its residuals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.arima import COEFFICIENTS, fit_arima, forecast_arima
from gleanery.operators.autoregression import forecast_changes
from gleanery.operators.relational import concat_tables
from gleanery.operators.series import (
    day_ordered_window,
    filter_by_coverage,
    series_window,
    with_difference,
)
from gleanery.plans.sales.evaluation import SEASON_DAYS, error_metrics
from gleanery.session import materialize

# Monetary differences below this tolerance are rounding errors.
HALF_CENT = 0.005


def compute_residuals(backtest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the residual series, ``actual`` minus ``forecast``, rounded to the cent."""
    return backtest.selectExpr(*keys, "day", "round(actual - forecast, 2) AS value")


def apply_ar_correction(
    base_df: DataFrame,
    residuals: DataFrame,
    keys: Sequence[str],
    start: date,
    end: date,
) -> DataFrame:
    """Return ``base_df`` from ``start`` to ``end`` with ``residual_forecast`` and ``total_forecast`` added.

    The residual forecast is the residual on the day before ``start`` plus the cumulative sum of its predicted
    first differences, ``diff_forecast``. If a series cannot be fitted, ``diff_forecast`` is null and that residual
    is carried forward unchanged. Series with no row for that day are dropped.
    """
    origin = start - timedelta(days=1)
    last_residuals = residuals.filter(f"day = DATE'{origin}'").selectExpr(
        *keys, "value AS last_residual"
    )
    return (
        base_df.filter(f"day BETWEEN DATE'{start}' AND DATE'{end}'")
        .join(last_residuals, list(keys))
        .join(
            forecast_changes(residuals, keys, origin, end, SEASON_DAYS),
            [*keys, "day"],
            "left",
        )
        .selectExpr(
            *base_df.columns,
            "change AS diff_forecast",
            "coalesce(value, last_residual) AS residual_forecast",
        )
        .selectExpr("*", "forecast + residual_forecast AS total_forecast")
    )


def apply_arima_correction(
    base_df: DataFrame,
    residuals: DataFrame,
    keys: Sequence[str],
    start: date,
    end: date,
) -> DataFrame:
    """Like ``apply_ar_correction``, but fit a seasonal ARIMA to the differenced residuals.

    The output includes the model's coefficients and test errors. The year before ``start`` is held out as the
    test set, so the forecast runs through that year and on to ``end``. Series that cannot be fitted or do not
    cover the holdout year are dropped.
    """
    diffs, origin = _prepare_residual_diffs(residuals, keys, start)
    models = materialize(fit_arima(diffs, keys, origin, SEASON_DAYS, HALF_CENT))
    forecasts = materialize(forecast_arima(models, keys, origin, end, SEASON_DAYS))
    last_residuals = diffs.filter(f"day = DATE'{start}' - 1").selectExpr(
        *keys, "residual"
    )
    model_summary = models.join(
        _compute_test_errors(forecasts, diffs, keys), list(keys)
    ).join(last_residuals, list(keys))
    residual_forecast_expr = f"residual + sum(diff_forecast) {day_ordered_window(keys)}"
    return (
        base_df.filter(f"day >= DATE'{start}'")
        .join(forecasts.withColumnRenamed("forecast", "diff_forecast"), [*keys, "day"])
        .join(model_summary, list(keys))
        .selectExpr(
            *base_df.columns,
            "diff_forecast",
            f"{residual_forecast_expr} AS residual_forecast",
            f"forecast + ({residual_forecast_expr}) AS total_forecast",
            *COEFFICIENTS,
            "test_mae",
            "test_mse",
        )
    )


def compare_models(residuals: DataFrame, keys: Sequence[str], start: date) -> DataFrame:
    """Compute test errors per series and ``model`` on the differenced residuals for the year before ``start``.

    ``is_best`` flags the model with the lowest MSE; ties go to the simpler model.
    """
    diffs, origin = _prepare_residual_diffs(residuals, keys, start)
    forecast_args = origin, start - timedelta(days=1), SEASON_DAYS
    # Ordered from simplest to most complex; this order breaks ties.
    forecasts_by_model = {
        "no_change": diffs.filter(f"day > DATE'{origin}'").selectExpr(
            *keys, "day", "0D AS forecast"
        ),
        "autoregression": forecast_changes(residuals, keys, *forecast_args).selectExpr(
            *keys, "day", "change AS forecast"
        ),
        "arima": forecast_arima(
            fit_arima(diffs, keys, origin, SEASON_DAYS, HALF_CENT), keys, *forecast_args
        ),
    }
    forecasts = concat_tables(
        *[
            df.withColumn("model", F.lit(name))
            for name, df in forecasts_by_model.items()
        ]
    )
    sort_key = f"struct(test_mse, find_in_set(model, '{','.join(forecasts_by_model)}'))"
    errors = _compute_test_errors(forecasts, diffs, keys, "model")
    return errors.selectExpr(
        "*", f"model = min_by(model, {sort_key}) {series_window(keys)} AS is_best"
    )


def _prepare_residual_diffs(
    residuals: DataFrame, keys: Sequence[str], start: date
) -> tuple[DataFrame, date]:
    """Return the differenced residuals and the forecast origin (the last training day).

    The DataFrame has ``residual`` and its first difference as ``value``, for series covering the year before ``start``.
    """
    test_end = start - timedelta(days=1)
    origin = date(start.year - 1, start.month, 1) + timedelta(days=start.day - 2)
    history = filter_by_coverage(
        residuals.filter(f"day <= DATE'{test_end}'"), keys, origin, test_end
    ).withColumnRenamed("value", "residual")
    return materialize(with_difference(history, keys, "residual", "value")), origin


def _compute_test_errors(
    forecasts: DataFrame, diffs: DataFrame, keys: Sequence[str], *extra_keys: str
) -> DataFrame:
    joined_df = forecasts.join(
        diffs.selectExpr(*keys, "day", "value AS actual"), [*keys, "day"]
    )
    errors = error_metrics(joined_df, [*keys, *extra_keys])
    return errors.selectExpr(*keys, *extra_keys, "mae AS test_mae", "mse AS test_mse")
