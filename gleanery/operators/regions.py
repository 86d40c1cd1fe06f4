"""Connected-component labelling for grids of any size, such as the high-energy regions of a long spectrogram."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.array_rows import map_arrays
from gleanery.operators.components import connected_components, find_min_reachable
from gleanery.operators.relational import join_null_safe
from gleanery.session import materialize_parquet


def find_grid_regions(
    cells: DataFrame, keys: Sequence[str], row: str, column: str, tile_size: int = 128
) -> DataFrame:
    """Return one row per 4-connected region of ``cells``, given int ``row`` and ``column`` coordinates.

    Each region has a ``cells`` count and an inclusive bounding box, named like ``<row>_min``. It is identified by its
    first cell in row-major order, ``(<row>_min, first_<column>)``. Duplicate cells count once; keys are null-safe.

    Each square tile of side ``tile_size`` is labelled locally in a task. Only its border cells are passed on: they
    form edges between the components of adjacent tiles, and the connected components of that graph are the regions.
    """

    def label_tile(flat_indices: np.ndarray, top: int, left: int) -> Iterator[tuple]:
        rows, columns = np.divmod(flat_indices, tile_size)
        below = np.searchsorted(flat_indices, flat_indices + tile_size).clip(
            max=len(flat_indices) - 1
        )
        down_src = np.flatnonzero(flat_indices[below] == flat_indices + tile_size)
        right_src = np.flatnonzero((np.diff(flat_indices) == 1) & (columns[1:] > 0))
        roots = find_min_reachable(
            len(flat_indices),
            np.append(down_src, right_src),
            np.append(below[down_src], right_src + 1),
        )
        sort_order = np.argsort(roots, kind="stable")
        on_border = np.isin([rows, columns], [0, tile_size - 1]).any(axis=0)
        for members in np.split(
            sort_order, np.flatnonzero(np.diff(roots[sort_order])) + 1
        ):
            y = rows[members] + top
            x = columns[members] + left
            yield len(members), y[0], y[-1], x.min(), x.max(), x[0], y[
                on_border[members]
            ], x[on_border[members]]

    tile_origin = [
        F.expr(f"{axis} - pmod({axis}, {tile_size:d}) AS {name}")
        for name, axis in (("top", row), ("side", column))
    ]
    indices_sql = f"sort_array(collect_set(pmod({row}, {tile_size}) * {tile_size} + pmod({column}, {tile_size}))) AS places"
    tiles = (
        cells.dropna(subset=[row, column])
        .groupBy(F.struct(*keys).alias("grid"), *tile_origin)
        .agg(F.expr(indices_sql))
    )
    schema = "cells bigint, y_min int, y_max int, x_min int, x_max int, x_first int, y array<int>, x array<int>"
    tile_components = map_arrays(
        tiles, ["places", "top", "side"], label_tile, schema, ["grid"]
    )
    tile_components = materialize_parquet(
        tile_components.withColumn("vertex", F.monotonically_increasing_id())
    )
    axes = {"y": row, "x": column}
    bounds = [
        f"{func}({prefix}_{func}) AS {axis}_{func}"
        for prefix, axis in axes.items()
        for func in ("min", "max")
    ]
    return (
        tile_components.join(
            connected_components(_build_border_edges(tile_components, tile_size)),
            "vertex",
            "left",
        )
        .groupBy("grid", F.coalesce("component", "vertex").alias("region"))
        .agg(
            F.expr(f"min(struct(y_min, x_first)).x_first AS first_{column}"),
            F.expr("sum(cells) AS cells"),
            *map(F.expr, bounds),
        )
        .selectExpr("grid.*", "* EXCEPT (grid, region)")
    )


def with_dominant_flag(
    regions: DataFrame, keys: Sequence[str], row: str, column: str
) -> DataFrame:
    """Add each grid's ``regions`` count and flag its largest as ``is_dominant``, breaking ties by first cell."""
    sort_key = f"struct(-cells AS size, {row}_min, first_{column})"
    grid_stats = regions.groupBy(*keys).agg(
        F.expr("count(*) AS regions"), F.expr(f"min({sort_key}) AS _best")
    )
    return (
        join_null_safe(regions, grid_stats, keys)
        .withColumn("is_dominant", F.expr(f"{sort_key} = _best"))
        .drop("_best")
    )


def _build_border_edges(tile_components: DataFrame, tile_size: int) -> DataFrame:
    """Link components across tile borders. Adjacent cells share a key: the direction and the lower or right cell."""
    border_keys = f"""stack(4,
        pmod(y, {tile_size}) = 0, 'down', y, x,      pmod(y + 1, {tile_size}) = 0, 'down', y + 1, x,
        pmod(x, {tile_size}) = 0, 'across', y, x,    pmod(x + 1, {tile_size}) = 0, 'across', y, x + 1
    ) AS (is_seam, direction, y, x)"""
    return (
        tile_components.selectExpr("grid", "vertex", "inline(arrays_zip(y, x))")
        .selectExpr("grid", "vertex", border_keys)
        .filter("is_seam")
        .groupBy("grid", "direction", "y", "x")
        .agg(F.min("vertex").alias("src"), F.max("vertex").alias("dst"))
        .filter("src < dst")
    )
