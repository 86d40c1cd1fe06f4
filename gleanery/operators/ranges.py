"""Range joins and range aggregations, implemented as equi-joins on hierarchical bins (cells).

Spark runs a plain ``BETWEEN`` join as a nested loop over all rows of a key. Here a cell at level ``s`` spans
``2 ** s`` positions, and each range picks levels based on its width, so long and short ranges can be mixed.

Bounds are inclusive. Rows match only if their ``keys`` are equal and not null; a null bound or point, or a
range whose upper bound is below its lower bound, matches nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from gleanery.functions.dates import ntz_to_instant_sql
from gleanery.operators.relational import concat_tables, join_null_safe
from gleanery.session import materialize

# ``range_join`` uses every third level, so a range maps to at most 17 cells and a point to at most 21.
_LEVEL_STEP = 3
# Positions of fractional numbers are clamped to this absolute value.
_MAX_POSITION = 2.0**62
# Aggregate function used to merge each partial aggregate across cells.
_MERGE_FUNCTIONS = {"count": "sum", "least": "min", "greatest": "max", "total": "sum"}


def range_join(
    ranges: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    low: str,
    high: str,
    point: str,
    how: str = "inner",
    resolution: float = 2**-20,
) -> DataFrame:
    """Join ``ranges`` to ``points`` on ``keys`` where ``point`` is between ``low`` and ``high``, inclusive.

    These three columns must be all numbers, all dates or all timestamps. The tables must share no column names
    except the keys. With ``how="left"``, unmatched ranges are kept with null point columns. For fractional numbers,
    ``resolution`` is the width of the finest cells; it affects only performance.

    Each range is exploded to the few cells it overlaps, each at most half its width, and each point to one cell per
    level in use. A pair therefore joins at most once, and an exact bounds filter removes the false positives.
    Adaptive query execution splits skewed cells. ``ranges`` is read twice; materialize it first if it is expensive.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A range join is inner or left, not {how!r}.")
    width = "double(cast(_last as decimal(20,0)) - _first + 1)"
    first_pos, last_pos = (
        _position_sql(ranges, bound, resolution) for bound in (low, high)
    )
    leveled_ranges = (
        ranges.filter(f"{low} <= {high}")
        .selectExpr("*", f"{first_pos} AS _first", f"{last_pos} AS _last")
        .selectExpr(
            "*",
            f"int(greatest(log2({width}) - 1, 0) / {_LEVEL_STEP}) * {_LEVEL_STEP} AS _level",
        )
    )
    levels = [
        level for (level,) in leveled_ranges.select("_level").distinct().collect()
    ]
    range_cells = leveled_ranges.selectExpr(
        "*",
        "explode(sequence(shiftright(_first, _level), shiftright(_last, _level))) AS _cell",
    )
    leveled_points = points.withColumn(
        "_level", F.explode(F.lit(levels).cast("array<int>"))
    )
    point_cells = leveled_points.selectExpr(
        "*", f"shiftright({_position_sql(points, point, resolution)}, _level) AS _cell"
    )
    matches = range_cells.join(point_cells, [*keys, "_level", "_cell"]).filter(
        f"{point} >= {low} AND {point} <= {high}"
    )
    matches = matches.select(*ranges.columns, *points.drop(*keys).columns)
    if how == "inner":
        return matches
    matches = materialize(matches)
    range_keys = [*keys, low, high]
    return concat_tables(
        matches,
        ranges.join(matches.select(*range_keys).distinct(), range_keys, "left_anti"),
    )


def aggregate_ranges(
    ranges: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    low: str,
    high: str,
    point: str,
    value: str,
) -> DataFrame:
    """Add the ``count``, ``least``, ``greatest`` and ``total`` of the non-null ``value`` of each range's points.

    A range with no such points gets a count of 0 and nulls otherwise. Bounds and points must be integers, dates or
    timestamps. Range-point pairs are never generated: points are pre-aggregated per cell at every level, as in a
    segment tree, and each distinct range is decomposed exactly into at most two cells per level.
    """
    if not all(
        _is_discrete(df, name)
        for df, name in ((ranges, low), (ranges, high), (points, point))
    ):
        raise TypeError(
            "Ranges are summarised over whole numbers, dates or timestamps; scale fractions first."
        )
    range_keys = [*keys, low, high]
    distinct_ranges = (
        ranges.select(*range_keys)
        .filter(f"{low} <= {high}")
        .distinct()
        .selectExpr(
            "*",
            f"{_position_sql(ranges, low)} AS _first",
            f"{_position_sql(ranges, high)} AS _last",
        )
        .selectExpr(
            "*",
            "least(int(log2(cast(_last as decimal(20,0)) - _first + 1)) + 1, 63) AS _top",
        )
    )
    # Per level, use the first and last cell fully inside the range, unless the parent cell is fully inside too.
    is_start_aligned = "shiftleft(shiftright(_first, _level), _level) = _first"
    is_end_aligned = "shiftleft(shiftright(~_last, _level), _level) = ~_last"
    boundary_cells = "array(if(_from & 1 = 1, _from, NULL), if(_to & 1 = 0, _to, NULL))"
    range_cells = (
        distinct_ranges.selectExpr("*", "explode(sequence(0, _top)) AS _level")
        .selectExpr(
            *range_keys,
            "_level",
            f"shiftright(_first, _level) + int(NOT {is_start_aligned}) AS _from",
            f"shiftright(_last, _level) - int(NOT {is_end_aligned}) AS _to",
        )
        .filter("_from <= _to")
        .selectExpr(*range_keys, "_level", f"explode({boundary_cells}) AS _cell")
    )
    merge_aggs = [
        F.expr(f"{func}({name}) AS {name}") for name, func in _MERGE_FUNCTIONS.items()
    ]
    sum_input = (
        f"cast({value} as decimal(20,0))"
        if isinstance(points.schema[value].dataType, IntegralType)
        else value
    )
    initial_stats = (
        "1L AS count",
        f"{value} AS least",
        f"{value} AS greatest",
        f"{sum_input} AS total",
    )
    cell_stats = (
        points.filter(f"{value} IS NOT NULL")
        .selectExpr(*keys, f"{_position_sql(points, point)} AS _at", *initial_stats)
        .groupBy(*keys, "_at")
        .agg(*merge_aggs)
        .selectExpr(
            "*",
            f"explode(sequence(0, {distinct_ranges.agg(F.max('_top')).first()[0] or 0})) AS _level",
        )
        .groupBy(*keys, "_level", F.expr("shiftright(_at, _level) AS _cell"))
        .agg(*merge_aggs)
    )
    range_stats = (
        range_cells.join(cell_stats, [*keys, "_level", "_cell"])
        .groupBy(*range_keys)
        .agg(*merge_aggs)
    )
    joined = join_null_safe(ranges, range_stats, range_keys, "left")
    return joined.withColumn("count", F.coalesce("count", F.lit(0)))


def _is_discrete(df: DataFrame, name: str) -> bool:
    return isinstance(
        df.schema[name].dataType,
        (IntegralType, DateType, TimestampType, TimestampNTZType),
    )


def _position_sql(df: DataFrame, name: str, resolution: float = 1) -> str:
    """Return SQL mapping the column to a non-decreasing bigint, strictly increasing for discrete types."""
    match df.schema[name].dataType:
        case IntegralType():
            return f"bigint({name})"
        case DateType():
            return f"bigint(unix_date({name}))"
        case TimestampType():
            return f"unix_micros({name})"
        case TimestampNTZType():
            return f"unix_micros({ntz_to_instant_sql(name)})"
    return f"floor(least(greatest(double({name}) / {float(resolution)}D, {-_MAX_POSITION}D), {_MAX_POSITION}D))"
