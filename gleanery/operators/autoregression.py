"""Seasonal autoregression on the daily changes of many series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.series import day_ordered_window, with_difference, with_lags

MIN_FIT_DAYS = 100


def forecast_changes(
    series: DataFrame, keys: Sequence[str], origin: date, end: date, period: int
) -> DataFrame:
    """Forecast each series from ``origin`` to ``end``, returning ``(keys, day, change, value)``.

    Each daily change is regressed, without an intercept, on the changes at lags 1, ``period`` and
    ``period + 1``. Changes are forecast recursively, and their cumulative sum is added to the value at
    ``origin``. Spark aggregates the normal equations; only the 3x3 solve and the recursion run in
    Python. Series with no value at ``origin``, too few days or a singular system produce
    no rows.
    """
    lags = (1, period, period + 1)
    horizon = (end - origin).days

    @F.pandas_udf("array<double>")
    def forecast_udf(moments: pd.Series, recent: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _forecast_recursively(*fit, lags, horizon)
                for fit in zip(moments, recent)
            ],
            dtype=object,
        )

    changes = with_difference(
        series.where(f"day <= DATE'{origin}'"), keys, "value", "_0"
    )
    cross_products = ", ".join(
        f"sum(_{row} * _{column})" for row in lags for column in (*lags, 0)
    )
    fits = (
        with_lags(changes, keys, "_0", {f"_{lag}": lag for lag in lags})
        .selectExpr(
            "*",
            f"if(day > DATE'{origin}' - {lags[-1]}, struct(day, _0), NULL) AS _recent",
        )
        .where(f"_{lags[-1]} IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.expr(f"array({cross_products}) AS moments"),
            F.expr("sort_array(collect_list(_recent))._0 AS recent"),
            F.expr(f"max(if(day = DATE'{origin}', value, NULL)) AS anchor"),
            F.expr("count(*) AS days"),
        )
        .where(f"anchor IS NOT NULL AND days >= {max(MIN_FIT_DAYS, lags[-1])}")
    )
    return (
        fits.select(
            *keys,
            "anchor",
            F.posexplode(forecast_udf("moments", "recent")).alias("ahead", "change"),
        )
        .withColumn("day", F.expr(f"date_add(DATE'{origin}', ahead + 1)"))
        .selectExpr(
            *keys,
            "day",
            "change",
            f"anchor + sum(change) {day_ordered_window(keys)} AS value",
        )
    )


def _forecast_recursively(
    moments: np.ndarray, recent: np.ndarray, lags: Sequence[int], horizon: int
) -> list[float]:
    normal_equations = moments.reshape(len(lags), -1)
    if np.linalg.matrix_rank(normal_equations[:, :-1], rtol=1e-13) < len(lags):
        return []
    weights = np.linalg.solve(
        normal_equations[:, :-1], normal_equations[:, -1]
    ).tolist()
    changes = recent.tolist()
    for _ in range(horizon):
        changes.append(
            sum(weight * changes[-lag] for weight, lag in zip(weights, lags))
        )
    return changes[len(recent) :]
