import random

import pytest

from gleanery.operators.regions import find_grid_regions, with_dominant_flag
from tests.support import assert_rows, frame


def flood_fill(cells):
    unvisited = set(cells)
    while unvisited:
        region = [unvisited.pop()]
        for y, x in region:
            neighbors = unvisited & {(y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)}
            region.extend(neighbors)
            unvisited -= neighbors
        ys, xs = zip(*region)
        yield min(region)[1], len(region), min(ys), max(ys), min(xs), max(xs)


@pytest.mark.parametrize("tile", [1, 4, 64])
def test_grid_regions_match_flood_fill_for_any_tile_size(spark, tile):
    rng = random.Random(tile)
    grids = {
        key: [
            (y, x) for y in range(-9, 14) for x in range(-20, 30) if rng.random() < 0.55
        ]
        for key in (1, None)
    }
    grids[2] = [(0, 0), (0, 0), (1, 1), (3, 4), (4, 3)]
    rows = [(key, *cell) for key, cells in grids.items() for cell in cells]
    regions_df = find_grid_regions(
        frame(spark, [*rows, (2, None, 0)], "k int, y int, x int"),
        ["k"],
        "y",
        "x",
        tile,
    )
    assert_rows(
        regions_df,
        [
            (key, *region)
            for key, cells in grids.items()
            for region in flood_fill(cells)
        ],
    )


def test_dominant_flag_breaks_ties_by_lowest_cell_coordinates(spark):
    regions_df = frame(
        spark,
        [(1, 5, 2, 0), (1, 3, 2, 0), (1, 0, 1, 0)],
        "k int, first_x int, cells int, y_min int",
    )
    flagged_df = with_dominant_flag(regions_df, ["k"], "y", "x").select(
        "first_x", "regions", "is_dominant"
    )
    assert_rows(flagged_df, [(5, 3, False), (3, 3, True), (0, 3, False)])
