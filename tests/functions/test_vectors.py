import math

import pytest
from pyspark.sql import functions as F

from gleanery.functions import draws, vectors
from tests.support import assert_column_cases

FLOAT_ARRAY_SCHEMA = "x array<float>"


def test_all_finite_is_never_null(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf],
        [0.0, -math.inf],
    ]
    assert_column_cases(
        spark,
        vectors.all_finite,
        [([0.0, -3e38], True), *[(x, False) for x in invalid_vectors]],
        FLOAT_ARRAY_SCHEMA,
    )


def test_pad_or_truncate(spark):
    cases = [([1.0], [1.0, 0.0]), ([1.0, 2.0, 3.0], [1.0, 2.0]), ([], [0.0, 0.0])]
    assert_column_cases(
        spark, lambda x: vectors.pad_or_truncate(x, "2"), cases, FLOAT_ARRAY_SCHEMA
    )


def test_arg_max_and_top_k_break_ties_by_lowest_index(spark):
    assert_column_cases(
        spark,
        vectors.arg_max,
        [([1.0, 5.0, 5.0], 1), ([-0.0, 0.0], 0)],
        FLOAT_ARRAY_SCHEMA,
    )
    cases = [([1.0, 5.0, 5.0, 2.0], [1, 2, 3]), ([-0.0, 0.0], [0, 1])]
    assert_column_cases(
        spark, lambda x: vectors.top_k_indices(x, 3), cases, FLOAT_ARRAY_SCHEMA
    )


def test_log_softmax_is_numerically_stable_for_large_logits(spark):
    cases = [([3e38, 3e38], pytest.approx(math.log(0.5))), ([0.0, 2000.0], -2000.0)]
    assert_column_cases(
        spark, lambda x: vectors.log_softmax(x, "0"), cases, FLOAT_ARRAY_SCHEMA
    )


def test_random_values_are_uniform_and_uncorrelated(spark):
    samples_df = spark.range(50_000).select(
        draws.random_fraction(1, "a", "id").alias("a"),
        draws.random_fraction(1, "b", "id").alias("b"),
        draws.random_fraction(2, "a", "id").alias("c"),
        draws.random_int_below(5, 1, "d", "id").alias("d"),
    )
    summary_df = samples_df.agg(
        F.avg("a"),
        F.corr("a", "b"),
        F.corr("a", "c"),
        F.avg("d"),
        F.min("d"),
        F.max("d"),
    )
    assert tuple(summary_df.first()) == pytest.approx((0.5, 0, 0, 2, 0, 4), abs=0.02)
