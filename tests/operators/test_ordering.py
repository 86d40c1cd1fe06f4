import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleanery.operators import ordering, quantiles
from tests.support import assert_rows, frame, index_by_key


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(3)
    keys = ["hot"] * 5 + [None, "a", "b"]
    return [
        (rng.choice(keys), at, rng.randint(-9, 99))
        for at in rng.sample(range(-2000, 2000), 900)
    ] + [("one", 0, 4)]


@pytest.mark.parametrize("block", [None, "shiftright(at, 6)"])
def test_running_totals_carry_across_blocks(spark, skewed, block):
    totals = Counter()
    running_totals = Counter()
    expected = []
    for key, _, amount in skewed:
        totals[key] += amount
    for key, position, amount in sorted(skewed, key=lambda row: row[1]):
        running_totals[key] += amount
        expected.append((key, position, amount, running_totals[key], totals[key]))
    df = frame(spark, skewed, "k string, at int, x int")
    assert_rows(
        ordering.with_running_total(
            df, ["k"], ["at"], "x", "run", "all", block and F.expr(block)
        ),
        expected,
    )


def test_range_blocks_split_single_large_group(spark):
    df = spark.range(500_000).selectExpr("0 AS k", "id", "xxhash64(id) AS filler")
    assert (
        ordering.assign_range_blocks(df, ["k", "id"])
        .select("_block")
        .distinct()
        .count()
        > 1
    )
    assert (
        ordering.with_row_number(df, ["k"], ["id"], "n").filter("n != id + 1").isEmpty()
    )


def test_dense_codes_follow_unicode_code_point_order(spark):
    df = frame(spark, [(v,) for v in ["b", "B", None, "é", "b", ""]], "v string")
    assert_rows(
        ordering.build_dense_codes(df, "v", "code"),
        [("", 0), ("B", 1), ("b", 2), ("é", 3)],
    )


def test_grouped_and_windowed_quantiles_match_numpy(spark, skewed):
    levels = {"least": 0, "p03": 0.03, "p50": 0.5, "p90": 0.9, "most": 1}
    df = frame(
        spark, [*skewed, ("hot", 0, None), ("none", 0, None)], "k string, at int, x int"
    )
    grouped = index_by_key(quantiles.exact_quantiles(df, ["k"], "x", levels), "k")
    windowed = index_by_key(
        quantiles.with_quantiles(df, ["k"], "x", levels)
        .select("k", *levels)
        .distinct(),
        "k",
    )
    assert windowed.pop("none")["p50"] is None and grouped == windowed
    for key, row in grouped.items():
        expected = np.quantile(
            [x for k, _, x in skewed if k == key], list(levels.values())
        )
        assert [float(row[name]) for name in levels] == pytest.approx(expected)


def test_quantile_at_integer_rank_returns_exact_value(spark):
    df = frame(spark, [(Decimal(i**3) / 100,) for i in range(101)], "x decimal(18,2)")
    assert_rows(
        quantiles.exact_quantiles(df, [], "x", {"q": 0.07}), [(Decimal("3.43"),)]
    )


def test_rejects_out_of_range_quantile_levels(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles.with_quantiles(spark.range(1), ["id"], "id", {"q": 50})


@pytest.mark.parametrize("level", [0, 0.5, 0.76, 1])
def test_clamping_preserves_quantile_and_reduces_cardinality(spark, level):
    rows = [(1, x) for x in np.random.default_rng(0).uniform(-80, 0, 1500).tolist()]
    df = frame(
        spark, [*rows, (1, None), (2, -7.5), (2, 3.25), (3, 4.0)], "k int, x double"
    ).coalesce(1)
    clamped_df = quantiles.clamp_to_quantile_blocks(
        df, ["k"], "x", level, block := F.floor("x")
    )
    expected = quantiles.exact_quantiles(df, ["k"], "x", {"q": level}, block).collect()
    assert_rows(
        quantiles.exact_quantiles(clamped_df, ["k"], "x", {"q": level}, block),
        expected,
        0,
    )
    assert clamped_df.distinct().count() < 80
