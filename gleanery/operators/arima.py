"""Seasonal ARIMA (1,1,1)(1,1,1,period) models for many daily series, fitted by conditional least squares.

With B the one-day backshift operator, the differenced series ``w = (1 - B)(1 - B^period) value`` follows
``(1 - ar B)(1 - seasonal_ar B^period) w = (1 + ma B)(1 + seasonal_ma B^period) e``, where w and e are 0 before the
first day. The sum of squared residuals e can have several local minima, especially near the bounds, where the
coefficients of an over-differenced series lie. Each series is therefore exploded over a grid of initial guesses and
optimized from each, and an aggregation keeps the best fit. A series is stored as one array, bounded by its date range.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.array_rows import map_arrays
from gleanery.operators.relational import keep_first
from gleanery.operators.series import day_ordered_window, with_difference
from gleanery.session import materialize

COEFFICIENTS = ("ar", "seasonal_ar", "ma", "seasonal_ma")
# Coefficients within this bound keep the model stationary and invertible.
COEFFICIENT_BOUND = 0.99
# Initial (ar, ma) guesses for both the daily and the seasonal factor: no terms, an MA term that cancels the
# differencing, and both ends of the line along which the AR and MA terms cancel.
_FACTOR_INITIAL_GUESSES = [(0.0, 0.0), (0.0, -0.9), (0.9, -0.9), (-0.9, 0.9)]
INITIAL_GUESSES = [
    [daily[0], seasonal[0], daily[1], seasonal[1]]
    for daily, seasonal in product(_FACTOR_INITIAL_GUESSES, repeat=2)
]
MIN_FIT_DAYS, MAX_STEPS = 100, 200


def fit_arima(
    series: DataFrame,
    keys: Sequence[str],
    origin: date,
    period: int,
    least_change: float = 0,
) -> DataFrame:
    """Fit one model per gap-free series up to ``origin``, returning its ``COEFFICIENTS`` and residual ``squares``.

    A series needs a value at ``origin`` and at least ``MIN_FIT_DAYS`` differenced values, one or more of which exceed
    ``least_change`` in magnitude. The ``w`` and ``recent`` columns are retained for ``forecast_arima``.
    """

    def fit_from_guess(w: np.ndarray, initial_guess: np.ndarray) -> Iterator[tuple]:
        coefficients = _fit_coefficients(w, initial_guess, period)
        yield *coefficients, np.square(
            _compute_residuals(w, coefficients, period)
        ).sum()

    def collect_ordered(column: str, condition: str) -> Column:
        return F.expr(
            f"sort_array(collect_list(struct(day, {column})) FILTER (WHERE {condition})).{column}"
        )

    differenced = with_difference(
        series.filter(f"day <= DATE'{origin}'"), keys, "value", "_change"
    )
    last_season_start = f"date_sub(DATE'{origin}', {period:d})"
    histories = materialize(
        differenced.selectExpr(
            "*", f"_change - lag(_change, {period:d}) {day_ordered_window(keys)} AS _w"
        )
        .filter("value IS NOT NULL")
        .groupBy(*keys)
        .agg(
            collect_ordered("_w", "_w IS NOT NULL").alias("w"),
            collect_ordered("value", f"day >= {last_season_start}").alias("recent"),
        )
        .filter(f"size(recent) = {period + 1} AND size(w) >= {MIN_FIT_DAYS}")
        .filter(f"greatest(array_max(w), -array_min(w)) > {float(least_change)}D")
    )
    trials = histories.withColumn("start", F.explode(F.lit(INITIAL_GUESSES)))
    schema = ", ".join(f"{name} double" for name in (*COEFFICIENTS, "squares"))
    fits = map_arrays(trials, ["w", "start"], fit_from_guess, schema, keys)
    return keep_first(fits, keys, ["squares", *COEFFICIENTS]).join(
        histories, list(keys)
    )


def forecast_arima(
    models: DataFrame, keys: Sequence[str], origin: date, end: date, period: int
) -> DataFrame:
    """Return ``(keys, day, forecast)`` for each day after ``origin`` up to ``end``, assuming future errors are 0."""
    horizon = (end - origin).days

    def forecast_series(
        w: np.ndarray, recent: np.ndarray, coefficients: np.ndarray
    ) -> Iterator[tuple]:
        ar, seasonal_ar, ma, seasonal_ma = coefficients
        residuals = np.append(
            _compute_residuals(w, coefficients, period), np.zeros(horizon)
        )
        extended_w = _invert_lag_polynomial(
            _invert_lag_polynomial(
                _apply_lag_polynomial(
                    _apply_lag_polynomial(residuals, ma, 1), seasonal_ma, period
                ),
                -ar,
                1,
            ),
            -seasonal_ar,
            period,
        )
        changes = _invert_lag_polynomial(
            np.append(np.diff(recent), extended_w[len(w) :]), -1, period
        )
        yield (recent[-1] + np.cumsum(changes[period:]),)

    inputs = ["w", "recent", f"array({', '.join(COEFFICIENTS)})"]
    return (
        map_arrays(models, inputs, forecast_series, "forecasts array<double>", keys)
        .selectExpr(*keys, "posexplode(forecasts) AS (ahead, forecast)")
        .selectExpr(*keys, f"date_add(DATE'{origin}', ahead + 1) AS day", "forecast")
    )


def _fit_coefficients(
    w: np.ndarray, coefficients: np.ndarray, period: int
) -> np.ndarray:
    """Refine ``coefficients`` with Levenberg-Marquardt. A coefficient at an active bound is fixed for that step."""
    residuals, damping = _compute_residuals(w, coefficients, period), 1e-3
    lags = (1, period, 1, period)
    signs = (-1, -1, 1, 1)
    for _ in range(MAX_STEPS):
        # Each coefficient's derivative is the negated residuals, filtered by the inverse of its own factor and lagged.
        jacobian = -np.array(
            [
                _shift(_invert_lag_polynomial(residuals, sign * c, lag), lag)
                for c, lag, sign in zip(coefficients, lags, signs)
            ]
        )
        jacobian[
            (np.abs(coefficients) >= COEFFICIENT_BOUND)
            & (coefficients * (jacobian @ residuals) < 0)
        ] = 0
        approx_hessian = jacobian @ jacobian.T
        sse = residuals @ residuals
        while damping < 1e9:
            step = np.linalg.solve(
                approx_hessian + damping * sse * np.eye(len(coefficients)),
                jacobian @ residuals,
            )
            candidate = (coefficients - step).clip(
                -COEFFICIENT_BOUND, COEFFICIENT_BOUND
            )
            if (
                candidate_residuals := _compute_residuals(w, candidate, period)
            ) @ candidate_residuals < sse:
                coefficients, residuals, damping = (
                    candidate,
                    candidate_residuals,
                    max(damping / 5, 1e-9),
                )
                break
            damping *= 8
        if residuals @ residuals > (1 - 1e-9) * sse:
            break
    return coefficients


def _compute_residuals(
    w: np.ndarray, coefficients: np.ndarray, period: int
) -> np.ndarray:
    ar, seasonal_ar, ma, seasonal_ma = coefficients
    return _invert_lag_polynomial(
        _invert_lag_polynomial(
            _apply_lag_polynomial(
                _apply_lag_polynomial(w, -ar, 1), -seasonal_ar, period
            ),
            ma,
            1,
        ),
        seasonal_ma,
        period,
    )


def _apply_lag_polynomial(values: np.ndarray, weight: float, lag: int) -> np.ndarray:
    """Apply ``1 + weight * B^lag``."""
    return values + weight * _shift(values, lag)


def _invert_lag_polynomial(values: np.ndarray, weight: float, lag: int) -> np.ndarray:
    """Invert ``_apply_lag_polynomial`` without a per-day loop, using ``1 / (1 - z) = (1 + z)(1 + z^2)(1 + z^4)...``"""
    values, weight = values.copy(), -weight
    while lag < len(values) and abs(weight) > 1e-20:
        values[lag:] += weight * values[:-lag]
        weight, lag = weight * weight, 2 * lag
    return values


def _shift(values: np.ndarray, lag: int) -> np.ndarray:
    return np.concatenate([np.zeros(lag), values])[: len(values)]
