"""Cohort comparison and growth curve fitting. Spark aggregates the rows; Python UDFs receive only the aggregates."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import finite_or_null


def two_sample_t_test(
    df: DataFrame, is_group_a: Column, measures: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Run Student's t-test with pooled variance for each measure, in a single pass.

    Group a is where ``is_group_a`` is true and group b where it is false. Non-finite values are excluded
    per measure. The test results are null when a group is empty or the pooled variance is zero.
    """

    @F.pandas_udf("double")
    def p_value(t: pd.Series, degrees: pd.Series) -> pd.Series:
        return pd.Series(map(two_sided_p, t, degrees), dtype="float64")

    def build_summary_sql(measure: str) -> str:
        agg_exprs = [
            f"{aggregate}({measure}) FILTER (WHERE {condition}) AS {name}_{group}"
            for name, aggregate in {
                "n": "count",
                "mean": "avg",
                "variance": "var_pop",
            }.items()
            for group, condition in {"a": "_in_a", "b": "NOT _in_a"}.items()
        ]
        return f"struct('{measure}' AS measure, {', '.join(agg_exprs)})"

    pooled_variance = "try_divide(n_a * variance_a + n_b * variance_b, n_a + n_b - 2)"
    standard_error = (
        f"sqrt({pooled_variance} * (try_divide(1, n_a) + try_divide(1, n_b)))"
    )
    return (
        df.select(
            is_group_a.alias("_in_a"),
            *[finite_or_null(measure).alias(measure) for measure in measures],
        )
        .selectExpr(
            f"array({', '.join(map(build_summary_sql, measures))}) AS summaries"
        )
        .selectExpr("inline(summaries)")
        .selectExpr(
            "* EXCEPT (variance_a, variance_b)",
            f"try_divide(mean_a - mean_b, {standard_error}) AS t",
            "n_a + n_b - 2 AS degrees",
        )
        .withColumn("p_value", p_value("t", "degrees"))
        .withColumn("differs", F.expr(f"p_value < {alpha}D"))
    )


def two_sided_p(t: float, degrees: int) -> float:
    """Return the two-sided p-value of a t statistic with ``degrees`` degrees of freedom.

    With ``t = sqrt(degrees) * tan(angle)``, the density is proportional to ``cos(angle) ** (degrees - 1)``.
    Integrating this form stays accurate for the billions of degrees of freedom that a large table produces.
    """
    if math.isnan(t):
        return math.nan
    nodes, weights = np.polynomial.legendre.leggauss(128)

    def integrate_tail(start: float) -> float:
        half_width = min(math.pi / 2 - start, 10 / math.sqrt(degrees)) / 2
        angles = start + half_width * (nodes + 1)
        return (
            half_width
            * weights
            @ np.exp(-(degrees - 1) / 2 * np.log1p(np.tan(angles) ** 2))
        )

    return integrate_tail(math.atan(abs(t) / math.sqrt(degrees))) / integrate_tail(0.0)


def find_extreme_buckets(
    df: DataFrame, keys: Sequence[str], bucket: str, value: str
) -> DataFrame:
    """Return each group's buckets with the highest and lowest mean, and their absolute and relative difference.

    Means are compared to eight decimal places, and ties go to the smaller bucket.
    """
    means = df.groupBy(*keys, F.expr(f"{bucket} AS bucket")).agg(
        F.expr(f"avg({value}) AS mean")
    )
    extremes = means.groupBy(*keys).agg(
        F.expr("min(struct(-round(mean, 8) AS rank, bucket, mean)) AS high"),
        F.expr("min(struct(round(mean, 8) AS rank, bucket, mean)) AS low"),
    )
    return extremes.selectExpr(
        *keys,
        *[
            f"{extreme}.{field} AS {extreme}_{field}"
            for extreme in ("high", "low")
            for field in ("bucket", "mean")
        ],
        "high.mean - low.mean AS difference",
        "try_divide(high.mean, low.mean) - 1 AS excess",
    )


def fit_exponential_array(values: str) -> Column:
    """Fit ``a * exp(b * d)`` by nonlinear least squares to a short array of positive values at
    ``d = 1, 2, ...``, and return ``(a, b)``.

    Log-linear regression is not equivalent: it gives more weight to the small early values.
    """

    @F.pandas_udf("a double, b double")
    def fit(curves: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_fit_exponential, curves), columns=["a", "b"])

    return fit(values)


def _fit_exponential(y: np.ndarray) -> tuple[float, float]:
    # The optimal a has a closed form given b, and b lies between the minimum and maximum daily growth rate. A grid
    # search picks the best of possibly several local minima, and bisection on the error's derivative refines it.
    days = np.arange(1.0, len(y) + 1)
    growth_rates = np.diff(np.log(y))

    def fit_at_rate(rate: np.ndarray) -> np.ndarray:
        exponents = rate * days
        basis = np.exp(exponents - exponents.max(axis=-1, keepdims=True))
        return basis * (basis @ y / (basis**2).sum(axis=-1))[..., None]

    rate_grid = np.linspace(growth_rates.min(), growth_rates.max(), 1025)
    best_idx = np.argmin(((y - fit_at_rate(rate_grid[:, None])) ** 2).sum(axis=1))
    low = rate_grid[max(best_idx - 1, 0)]
    high = rate_grid[min(best_idx + 1, len(rate_grid) - 1)]
    for _ in range(50):
        rate = (low + high) / 2
        curve = fit_at_rate(rate)
        low, high = (rate, high) if (y - curve) @ (days * curve) > 0 else (low, rate)
    peak_idx = np.argmax(curve)
    return curve[peak_idx] * math.exp(-rate * days[peak_idx]), rate
