"""Stationarity tests and autocorrelation for daily time series."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.operators.series import (
    day_ordered_window,
    assign_overlapping_blocks,
    series_window,
    with_lags,
)

# The 5% critical value of the Dickey-Fuller test with a constant, as a polynomial in 1/N (MacKinnon, 2010).
CRITICAL_VALUE_5_PERCENT = (-2.86154, -2.8903, -4.234, -40.04)
# The p-value is the normal CDF of a polynomial in the statistic. Maps the statistic's upper bound to coefficients in
# ascending degree. The p-value is 0 below MIN_ADF_STATISTIC and 1 above the largest bound (MacKinnon, 1994).
P_VALUE_POLYNOMIALS = {
    -1.61: (2.1659, 1.4412, 0.038269),
    2.74: (1.7339, 0.93202, -0.12745, -0.010368),
}
MIN_ADF_STATISTIC = -18.83
# A column is treated as collinear with the others when its residual norm is below this fraction of its own norm.
_COLLINEARITY_TOLERANCE = 1e-9
# Observations per QR factorization block: at most 45 MB, even at the maximum lag that the date range allows.
BLOCK_DAYS = 32_768


def dickey_fuller_test(
    series: DataFrame, keys: Sequence[str], block_days: int = BLOCK_DAYS
) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series, with a constant term and the lag selected by AIC.

    All results are null if a regression is singular or fits perfectly, as it does for a constant series.
    Each block of days is reduced to the R factor of its regression matrix, and only these factors are retained.
    """
    result_fields = StructType.fromDDL(
        "used_lag int, observations int, statistic double"
    )
    arrow_schema = to_arrow_schema(
        schema := StructType([*series.select(*keys).schema, *result_fields])
    )

    def run_adf_test(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        r_factors, initial_values = {}, np.empty(0)
        for block in (block for batch in batches for block in batch.to_struct_array()):
            block_id, num_days, max_lag = (
                block[name].as_py() for name in ("block", "days", "longest")
            )
            r_factors[block_id] = np.linalg.qr(
                _build_regression_matrix(
                    y := block["values"].values.to_numpy(), max_lag
                ),
                mode="r",
            )
            if block_id == min(max_lag, num_days - 1) // block_days:
                initial_values = y[: max_lag + 1]
        result = _unit_root_test(
            np.vstack([r_factors[block_id] for block_id in sorted(r_factors)]),
            initial_values,
            num_days,
        )
        yield pa.record_batch(
            [[value] for value in (*key, *result)], schema=arrow_schema
        )

    indexed_series = series.selectExpr(
        *keys,
        "value",
        f"row_number() {day_ordered_window(keys)} - 1 AS place",
        f"count(*) {series_window(keys)} AS days",
    ).selectExpr("*", "int(ceil(12 * pow(days / 100, 0.25))) AS longest")
    critical_value = " + ".join(
        f"{c}D / pow(observations, {i})" for i, c in enumerate(CRITICAL_VALUE_5_PERCENT)
    )
    return (
        assign_overlapping_blocks(indexed_series, "place", block_days, "longest + 1")
        .groupBy(*keys, "days", "longest", "block")
        .agg(F.expr("sort_array(collect_list(struct(place, value))).value AS values"))
        .groupBy(*keys)
        .applyInArrow(run_adf_test, schema)
        .selectExpr(
            "*",
            f"{critical_value} AS critical_value",
            f"statistic < {critical_value} AS is_stationary",
        )
    )


def unit_root_p_value(statistic: str) -> Column:
    """Return the p-value of a ``dickey_fuller_test`` statistic under the unit root hypothesis, or null if it is null."""

    @F.pandas_udf("double")
    def normal_cdf(z: pd.Series) -> pd.Series:
        return z.map(lambda value: math.erfc(-value / math.sqrt(2)) / 2)

    def build_polynomial(coefs: Sequence[float]) -> str:
        return " + ".join(
            f"{coef}D * pow({statistic}, {power})" for power, coef in enumerate(coefs)
        )

    cases = [
        f"WHEN {statistic} <= {bound}D THEN {build_polynomial(coefs)}"
        for bound, coefs in P_VALUE_POLYNOMIALS.items()
    ]
    below_range = f"WHEN {statistic} < {MIN_ADF_STATISTIC}D THEN double('-inf')"
    above_range = f"ELSE {statistic} * double('inf')"
    return normal_cdf(F.expr(f"CASE {below_range} {' '.join(cases)} {above_range} END"))


def _unit_root_test(
    r_factors: np.ndarray, initial_values: np.ndarray, num_days: int
) -> tuple:
    max_lag = len(initial_values) - 1
    r_factor = _full_rank_r_factor(r_factors) if num_days >= 2 * max_lag + 4 else None
    if r_factor is None:
        return None, None, None
    # The regressions are nested, so one factorization gives the residual sum of squares for every lag.
    rss_by_lag = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
    lag = int(
        np.argmin(
            (num_days - 1 - max_lag) * np.log(rss_by_lag) + 2 * np.arange(max_lag + 1)
        )
    )
    # A shorter lag can also use the initial observations, which have too little history for the maximum lag.
    r_factor = _full_rank_r_factor(
        np.vstack(
            [
                r_factor[:, [*range(lag + 2), -1]],
                _build_regression_matrix(initial_values, lag),
            ]
        )
    )
    if r_factor is None:
        return None, None, None
    level_row = np.linalg.inv(r_factor[:-1, :-1])[1]
    num_observations = num_days - 1 - lag
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(num_observations - lag - 2)
    return (
        lag,
        num_observations,
        level_row @ r_factor[:-1, -1] / (residual_std * np.linalg.norm(level_row)),
    )


def _build_regression_matrix(y: np.ndarray, lag: int) -> np.ndarray:
    """Build rows of (constant, lagged level, lagged differences, difference) for days with ``lag`` prior differences."""
    if len(y) < lag + 2:
        return np.zeros((1, lag + 3))
    diffs = sliding_window_view(np.diff(y), lag + 1)[:, ::-1]
    return np.column_stack([np.ones(len(diffs)), y[lag:-1], diffs[:, 1:], diffs[:, 0]])


def _full_rank_r_factor(rows: np.ndarray) -> np.ndarray | None:
    """Return the R factor of the QR decomposition, or None if the columns are linearly dependent."""
    r_factor = np.linalg.qr(rows, mode="r")
    return (
        r_factor
        if (
            np.abs(np.diag(r_factor))
            > _COLLINEARITY_TOLERANCE * np.linalg.norm(rows, axis=0)
        ).all()
        else None
    )


def autocorrelation(series: DataFrame, keys: Sequence[str], max_lag: int) -> DataFrame:
    """Compute the ``acf`` and ``pacf`` of each series for each ``lag`` from 0 to ``max_lag``.

    Series that are constant or have fewer than ``2 * (max_lag + 1)`` observations are dropped.
    """

    @F.pandas_udf("array<double>")
    def pacf_udf(acf: pd.Series) -> pd.Series:
        return acf.map(_partial_autocorrelation)

    demeaned = series.selectExpr("*", f"value - avg(value) {series_window(keys)} AS _0")
    lag_product_sums = ", ".join(f"sum(_0 * _{lag})" for lag in range(max_lag + 1))
    return (
        with_lags(
            demeaned, keys, "_0", {f"_{lag}": lag for lag in range(1, max_lag + 1)}
        )
        .groupBy(*keys)
        .agg(
            F.expr(f"array({lag_product_sums}) AS sums"),
            F.expr(
                f"count(*) >= {2 * (max_lag + 1)} AND min(value) < max(value) AS is_informative"
            ),
        )
        .where("is_informative")
        .selectExpr(*keys, "transform(sums, s -> s / sums[0]) AS acf")
        .withColumn("pacf", pacf_udf("acf"))
        .selectExpr(*keys, "posexplode(arrays_zip(acf, pacf)) AS (lag, pair)")
        .select(*keys, "lag", "pair.*")
    )


def _partial_autocorrelation(acf: np.ndarray) -> list[float]:
    """Compute partial autocorrelations from ``acf`` using the Durbin-Levinson recursion."""
    pacf, coefs, variance = [1.0], np.empty(0), 1.0
    for lag in range(1, len(acf)):
        reflection_coef = (acf[lag] - coefs @ acf[lag - 1 : 0 : -1]) / variance
        coefs = np.append(coefs - reflection_coef * coefs[::-1], reflection_coef)
        variance *= 1 - reflection_coef**2
        pacf.append(reflection_coef)
    return pacf
