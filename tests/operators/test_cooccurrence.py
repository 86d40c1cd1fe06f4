from gleanery.operators import cooccurrence
from tests.support import frame, get_physical_plan


def test_estimates_distinct_items_only_for_large_baskets(spark, monkeypatch):
    plans = []
    original_materialize = cooccurrence.materialize
    monkeypatch.setattr(
        cooccurrence,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    line_items = [(0, item) for item in range(40)] + [(1, 7)] * 40 + [(2, 1), (2, 2)]
    tiles_df = cooccurrence.build_basket_tiles(
        frame(spark, line_items, "o int, i int"), "o", "i", tile_items=8
    )
    (estimate_plan,) = [plan for plan in plans if "approx_count_distinct" in plan]
    assert "LeftSemi" in estimate_plan
    assert dict(tiles_df.selectExpr("basket", "tiles > 1").collect()) == {
        0: True,
        1: False,
        2: False,
    }
