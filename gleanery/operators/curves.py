"""Least-squares exponential curve fitting for any number of points per key.

For a given rate, the optimal scale factor has a closed form, so only the rate is searched (variable projection, Golub
and Pereyra, 1973). Each iteration is a single aggregation over the points of all unconverged keys, so no task has to
hold a key's points in memory. Within each key, x is normalized to [0, 1] and y to a magnitude of at most 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import finite_or_null
from gleanery.operators.relational import concat_tables, keep_last
from gleanery.session import materialize_parquet, materialize_with_cleanup

# Initial grid of rates at which the error gradient is evaluated: dense where curves differ most, sparser further out.
_POSITIVE_RATES = [2 ** (half_steps / 2) for half_steps in range(-2, 13)] + [
    4.0**power for power in range(4, 16)
]
INITIAL_RATES = [*(-rate for rate in reversed(_POSITIVE_RATES)), 0.0, *_POSITIVE_RATES]
TOLERANCE, MAX_STEPS = 1e-11, 100


def fit_exponential_curves(
    df: DataFrame, keys: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Fit, per key, the ``a`` and ``b`` that minimize the sum of ``(y - a * exp(b * x)) ** 2`` over its ``points``.

    This differs from log-linear regression, which gives small values the most weight. Every row with finite x and y
    counts as a point, including duplicate x values; y may have either sign. Null keys compare equal. Keys with only
    one distinct x are dropped. ``places`` is the number of distinct x values. At the maximum x, ``actual_last`` is the
    mean y and ``fitted_last`` is the fitted value, which stays accurate even if x is so far from 0 that ``a`` overflows.

    The error may have several local minima. Each one bracketed by ``INITIAL_RATES`` is refined, and the lowest is used.
    """

    def fit() -> DataFrame:
        points = df.select(
            F.struct(*keys).alias("key"),
            finite_or_null(x_col).alias("x"),
            finite_or_null(y_col).alias("y"),
        )
        mean_by_x = materialize_parquet(
            points.dropna()
            .groupBy("key", "x")
            .agg(F.count("*").alias("n"), F.avg("y").alias("y"))
        )
        key_stats = mean_by_x.groupBy("key").agg(
            F.expr("sum(n) AS points"),
            F.expr("count(*) AS places"),
            F.expr("double(min(x)) AS first"),
            F.expr("double(max(x)) - min(x) AS span"),
            F.expr("coalesce(nullif(double(max(abs(y))), 0), 1) AS height"),
            F.expr("double(max_by(y, x)) AS actual_last"),
        )
        key_stats = materialize_parquet(key_stats.filter("places > 1"))
        scaled_points = materialize_parquet(
            mean_by_x.join(key_stats, "key").selectExpr(
                "key", "n", "(x - first) / span AS t", "y / height AS y"
            )
        )
        best_fits = keep_last(
            _find_local_minima(scaled_points),
            ["key"],
            ["factor * ye", "-abs(rate)", "rate"],
        )
        return best_fits.join(key_stats, "key").selectExpr(
            "key.*",
            "points",
            "places",
            "height * factor * exp(-rate * (int(rate > 0) + first / span)) AS a",
            "rate / span AS b",
            "actual_last",
            "height * factor * exp(least(rate, 0)) AS fitted_last",
        )

    return materialize_with_cleanup(df.sparkSession, fit)


def _find_local_minima(scaled_points: DataFrame) -> DataFrame:
    """Return the ``_evaluate_trial_rates`` result at each local minimum of the error.

    Each trial runs Newton's method on the rate, safeguarded by a bracket around the minimum. It falls back to
    bisection when a step would leave the bracket or is more than half the size of the step before last.
    """
    rate_window = "OVER (PARTITION BY key ORDER BY rate)"
    grid = _evaluate_trial_rates(
        scaled_points.withColumn("rate", F.explode(F.lit(INITIAL_RATES))),
        ["key", "rate"],
    )
    # Treat the descent direction at the outermost rates as inward, so that every key has a bracket.
    grid = grid.withColumn(
        "is_below", F.expr(f"if(abs(rate) = {INITIAL_RATES[-1]}D, rate < 0, is_below)")
    )
    secant_fraction = (
        "coalesce(try_divide(abs(slope), abs(slope) + abs(next.slope)), 1)"
    )
    trials = (
        grid.selectExpr(
            "*", f"lead(struct(rate, slope, is_below)) {rate_window} AS next"
        )
        .filter("is_below AND NOT next.is_below")
        .selectExpr(
            "key",
            "rate AS low",
            "next.rate AS high",
            f"rate + (next.rate - rate) * {secant_fraction} AS rate",
        )
        .selectExpr(
            "*", "2 * (high - low) AS last_step", "2 * (high - low) AS step_before"
        )
    )
    is_newton_step_safe = (
        "rate + step > low AND rate + step < high AND abs(step) <= step_before / 2"
    )
    has_converged = f"least(abs(step), high - low) <= {TOLERANCE}D * greatest(abs(rate), 1) OR is_zero"
    finished_trials = []
    for iteration in range(1, MAX_STEPS + 1):
        evaluated = _evaluate_trial_rates(
            scaled_points.join(trials, "key"), trials.columns
        ).withColumns(
            {
                "low": F.expr("if(is_below, rate, low)"),
                "high": F.expr("if(is_below, high, rate)"),
            }
        )
        evaluated = materialize_parquet(
            evaluated.withColumn(
                "is_done", F.expr(has_converged) | F.lit(iteration == MAX_STEPS)
            )
        )
        finished_trials.append(
            evaluated.filter("is_done").select("key", "rate", "factor", "ye")
        )
        trials = (
            evaluated.filter("NOT is_done")
            .selectExpr(
                "*",
                f"if({is_newton_step_safe}, rate + step, (low + high) / 2) AS moved",
            )
            .withColumns(
                {
                    "last_step": F.expr("abs(moved - rate)"),
                    "step_before": F.col("last_step"),
                }
            )
            .selectExpr(
                "key", "low", "high", "moved AS rate", "last_step", "step_before"
            )
        )
        if trials.isEmpty():
            break
    return concat_tables(*finished_trials)


def _evaluate_trial_rates(
    scaled_points: DataFrame, trial_cols: Sequence[str]
) -> DataFrame:
    """Compute each trial ``rate``'s optimal ``factor``, its Newton ``step``, and whether it ``is_below`` a minimum.

    The curve is normalized to a maximum of 1 to avoid overflow. The error decreases as ``factor * ye`` increases, and
    ``slope`` is half the derivative of that product's logarithm. If all but one point underflow, the search is
    directed back towards rate 0.
    """
    moment_sums = [
        F.expr(f"sum(n * {weight}{' * u' * power}) AS {name}{'u' * power}")
        for name, weight in {"ye": "y * e", "ee": "e * e"}.items()
        for power in range(3)
    ]
    curvature = "2 * (eeuu / ee - pow(eeu / ee, 2)) - (try_divide(yeuu, ye) - pow(try_divide(yeu, ye), 2))"
    return (
        scaled_points.selectExpr("*", "t - int(rate > 0) AS u")
        .selectExpr("*", "exp(rate * u) AS e")
        .groupBy(*trial_cols)
        .agg(*moment_sums, F.expr("bool_and(y = 0) AS is_zero"))
        .selectExpr(
            "*",
            "ye / ee AS factor",
            "coalesce(try_divide(yeu, ye) - eeu / ee, 0) AS slope",
            f"{curvature} AS bend",
        )
        .selectExpr(
            *trial_cols,
            "ye",
            "factor",
            "slope",
            "is_zero",
            "if(bend > 0, slope / bend, NULL) AS step",
            "slope > 0 OR slope = 0 AND rate < 0 AS is_below",
        )
    )
