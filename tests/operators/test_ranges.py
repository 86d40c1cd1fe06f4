import math
import random
from datetime import date, datetime, timedelta

import pytest

from gleanery.operators.ranges import range_join, aggregate_ranges
from tests.support import assert_rows, frame, get_physical_plan

LEAST, GREATEST = -(2**63), 2**63 - 1
# Spark type -> (converter from int, minimum value, maximum value).
RANGE_TYPES = {
    "bigint": (int, LEAST, GREATEST),
    "double": (lambda n: n / 7, -math.inf, math.inf),
    "date": (lambda n: date(1970, 1, 1) + timedelta(n), date.min, date.max),
    "timestamp_ntz": (
        lambda n: datetime(1970, 1, 1) + timedelta(microseconds=n),
        datetime.min,
        datetime.max,
    ),
}


def tables(spark, dtype):
    """Return ranges of widely varying widths and points with duplicates, as both row lists and DataFrames."""
    rng, (convert, min_value, max_value) = random.Random(1), RANGE_TYPES[dtype]
    spans = [
        (
            start := rng.randint(-600, 600),
            start + rng.randint(-1, 2 ** rng.randint(0, 10)),
        )
        for _ in range(120)
    ]
    ranges = [
        (rng.choice([1, 1, 2, 3, None]), convert(low), convert(high))
        for low, high in spans
    ]
    ranges += [
        ranges[0],
        (1, min_value, max_value),
        (1, convert(3), max_value),
        (1, max_value, max_value),
        (1, None, convert(9)),
    ]
    positions = [
        min_value,
        max_value,
        None,
        *(convert(rng.randint(-600, 600)) for _ in range(400)),
    ]
    points = [
        (1 if i < 3 else rng.choice([1, 2, None]), pos, i if i % 9 < 8 else None)
        for i, pos in enumerate(positions)
    ]
    schemas = f"k int, low {dtype}, high {dtype}", f"k int, at {dtype}, amount bigint"
    return (
        ranges,
        points,
        *(
            frame(spark, rows, schema).coalesce(2)
            for rows, schema in zip((ranges, points), schemas)
        ),
    )


def filter_points_in_range(key, low, high, points):
    return [
        (pos, amount)
        for k, pos, amount in points
        if None not in (key, low, pos) and k == key and low <= pos <= high
    ]


@pytest.mark.parametrize("kind", RANGE_TYPES)
def test_range_join_matches_nested_loop_reference(spark, kind):
    ranges, points, *dfs = tables(spark, kind)
    joined_df = range_join(*dfs, ["k"], "low", "high", "at")
    assert_rows(
        joined_df,
        [
            (*span, *point)
            for span in ranges
            for point in filter_points_in_range(*span, points)
        ],
    )
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "Cartesian" not in get_physical_plan(joined_df)


def test_left_range_join_keeps_unmatched_ranges(spark):
    ranges, points, *dfs = tables(spark, "bigint")
    expected = [
        (*span, *point)
        for span in ranges
        for point in filter_points_in_range(*span, points) or [(None, None)]
    ]
    assert_rows(range_join(*dfs, ["k"], "low", "high", "at", "left"), expected)
    assert range_join(
        dfs[0].limit(0), dfs[1], ["k"], "low", "high", "at", "left"
    ).isEmpty()


def test_range_join_handles_large_tables_with_no_join_keys_and_one_wide_range(spark):
    ranges_df = spark.range(200_000).selectExpr(
        "5 * id AS low", f"if(id = 0, {GREATEST}, 5 * id + 2) AS high"
    )
    points_df = spark.range(1_000_000).withColumnRenamed("id", "at")
    assert (
        range_join(ranges_df, points_df, [], "low", "high", "at").count()
        == 1_000_000 + 3 * 199_999
    )


@pytest.mark.parametrize("kind", ["bigint", "date"])
def test_aggregate_ranges_matches_brute_force(spark, kind):
    ranges, points, *dfs = tables(spark, kind)
    expected = []
    for span in ranges:
        amounts = [
            amount
            for _, amount in filter_points_in_range(*span, points)
            if amount is not None
        ]
        expected.append(
            (
                *span,
                len(amounts),
                *(
                    (min(amounts), max(amounts), sum(amounts))
                    if amounts
                    else [None] * 3
                ),
            )
        )
    aggregated_df = aggregate_ranges(*dfs, ["k"], "low", "high", "at", "amount")
    assert_rows(
        aggregated_df.withColumn("total", aggregated_df["total"].cast("bigint")),
        expected,
    )


def test_aggregate_ranges_rejects_floating_point_positions(spark):
    with pytest.raises(TypeError, match="scale fractions"):
        aggregate_ranges(
            *tables(spark, "double")[2:], ["k"], "low", "high", "at", "amount"
        )
