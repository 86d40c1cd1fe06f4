import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleanery.operators.statistics import (
    fit_exponential_array,
    find_extreme_buckets,
    two_sample_t_test,
    two_sided_p,
)
from tests.support import assert_rows, frame, index_by_key


@pytest.mark.parametrize("t", [0, 0.3, -2, 15, 4000])
def test_p_values_match_closed_form_solutions(t):
    assert two_sided_p(t, 1) == pytest.approx(
        2 / math.pi * math.atan2(1, abs(t)), rel=1e-9
    )
    root = math.sqrt(2 + t * t)
    assert two_sided_p(t, 2) == pytest.approx(2 / (root * (root + abs(t))), rel=1e-9)


def test_p_values_match_t_table_and_normal_limit():
    assert two_sided_p(2.228138852, 10) == pytest.approx(0.05, rel=1e-8)
    assert two_sided_p(2.625890521, 100) == pytest.approx(0.01, rel=1e-8)
    for t in (0.5, 2, 20):
        assert two_sided_p(t, 10**13) == pytest.approx(
            math.erfc(t / math.sqrt(2)), rel=1e-7, abs=0
        )


def test_t_test_handles_degenerate_samples_and_non_finite_values(spark):
    rows = [
        (True, 1.0, 0.1, 1.0, 5.0),
        (True, 3.0, 0.1, math.nan, None),
        (False, 4.0, 0.1, None, 6.0),
        (False, 8.0, 0.1, math.inf, None),
        (None, 99.0, 9.0, 9.0, 9.0),
    ]
    df = frame(
        spark,
        rows,
        "a boolean, plain double, flat double, one_sided double, pair double",
    )
    t = -4 / math.sqrt(5)
    expected = [
        ("plain", 2, 2, 2.0, 6.0, t, 2, 1 - abs(t) / math.sqrt(2 + t * t), False),
        ("flat", 2, 2, 0.1, 0.1, None, 2, None, None),
        ("one_sided", 1, 0, 1.0, None, None, -1, None, None),
        ("pair", 1, 1, 5.0, 6.0, None, 0, None, None),
    ]
    assert_rows(two_sample_t_test(df, F.col("a"), df.columns[1:]), expected)


def test_find_extreme_buckets_breaks_ties_by_lowest_bucket(spark):
    rows = [(None, 2, 0.1)] * 3 + [(None, -1, 0.1), ("x", 0, 0.0), ("x", 1, 2.0)]
    extremes_df = find_extreme_buckets(
        frame(spark, rows, "k string, b int, v double"), ["k"], "b", "v"
    )
    assert_rows(
        extremes_df,
        [(None, -1, 0.1, -1, 0.1, 0.0, 0.0), ("x", 1, 2.0, 0, 0.0, 2.0, None)],
    )


def test_exponential_fit_minimizes_squared_error_on_original_scale(spark):
    days = np.arange(1, 22)
    rng = np.random.default_rng(0)
    curves = {
        "exact": 3 * np.exp(0.25 * days),
        "flat": np.full(21, 7.0),
        "noisy": np.cumsum(rng.uniform(1, 500, 21)),
        "late_spike": np.cumsum(np.append(np.ones(20), 1e4)),
    }
    df = frame(
        spark,
        [(name, y.tolist()) for name, y in curves.items()],
        "name string, y array<double>",
    )
    fits = index_by_key(
        df.select("name", fit_exponential_array("y").alias("fit")).select(
            "name", "fit.*"
        ),
        "name",
    )
    assert (fits["exact"]["a"], fits["exact"]["b"]) == pytest.approx((3, 0.25))
    assert (fits["flat"]["a"], fits["flat"]["b"]) == pytest.approx((7, 0))
    for name, y in curves.items():
        basis = np.exp(np.linspace(-1, 8, 9001)[:, None] * days)
        grid_search_sse = (
            ((y - basis * (basis @ y / (basis**2).sum(axis=1))[:, None]) ** 2)
            .sum(axis=1)
            .min()
        )
        assert (
            (y - fits[name]["a"] * np.exp(fits[name]["b"] * days)) ** 2
        ).sum() <= grid_search_sse + 1e-9
