"""Item co-occurrence counts for market basket analysis.

Only ``count_item_pairs`` enumerates pairs, because they are its output. It generates each unordered
pair once, from bounded-size tiles of a basket, and pre-aggregates the counts map-side before the shuffle.
The totals used for support, confidence and lift are derived from basket sizes in linear time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import scaled_ratio
from gleanery.session import broadcast_if_small, materialize, get_shuffle_partitions

ITEMS_PER_TILE = 256


def build_basket_tiles(
    lines: DataFrame, basket_col: str, item_col: str, tile_items: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return the distinct items of each basket as rows of ``(basket, tiles, tile, items, has_null)``.

    A typical basket fits in one tile. Larger baskets are hash-partitioned into tiles of about ``tile_items``
    items each, so no single row or task has to hold an entire basket.
    """
    lines = lines.selectExpr(f"{basket_col} AS basket", f"{item_col} AS item")
    # Prefilter by row count: it is far cheaper than a distinct count, and only long baskets can need multiple tiles.
    long_baskets = materialize(
        lines.groupBy("basket").count().filter(f"count > {tile_items}").select("basket")
    )
    # The approximate count only affects tile sizes; the results are exact regardless.
    multi_tile_baskets = materialize(
        lines.join(
            broadcast_if_small(long_baskets, long_baskets.count()),
            "basket",
            "left_semi",
        )
        .groupBy("basket")
        .agg(
            F.expr(
                f"int(ceil(approx_count_distinct(item, 0.2) / {tile_items})) AS tiles"
            )
        )
        .filter("tiles > 1")
    )
    return materialize(
        lines.join(
            broadcast_if_small(multi_tile_baskets, multi_tile_baskets.count()),
            "basket",
            "left",
        )
        .selectExpr("basket", "item", "coalesce(tiles, 1) AS tiles")
        .groupBy("basket", "tiles", F.expr("int(pmod(xxhash64(item), tiles)) AS tile"))
        .agg(
            F.expr("sort_array(collect_set(item)) AS items"),
            F.expr("bool_or(item IS NULL) AS has_null"),
        )
    )


def count_item_pairs(tiles: DataFrame) -> DataFrame:
    """Return ``(item_a, item_b, order_count)``, with ``item_a < item_b``, for items that share a basket."""
    within_tile_pairs = tiles.selectExpr(
        "items", "posexplode(items) AS (earlier, item_b)"
    ).selectExpr("explode(slice(items, 1, earlier)) AS item_a", "item_b")
    pairs = within_tile_pairs.unionByName(_generate_cross_tile_pairs(tiles))
    return pairs.groupBy("item_a", "item_b").agg(F.expr("count(*) AS order_count"))


def _generate_cross_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Generate item pairs that span two tiles. Each tile pair has its own shuffle key, so large baskets cause no skew."""
    tile_pair_keys = ["basket", "low", "high"]
    return (
        tiles.filter("tiles > 1")
        .selectExpr(
            "basket", "tile", "items", "explode(sequence(0, tiles - 1)) AS other"
        )
        .filter("other != tile")
        .selectExpr(
            "basket",
            "least(tile, other) AS low",
            "greatest(tile, other) AS high",
            "items",
        )
        .repartition(get_shuffle_partitions(tiles), *tile_pair_keys)
        .groupBy(*tile_pair_keys)
        .agg(F.expr("collect_list(items) AS sides"))
        .selectExpr("explode(get(sides, 0)) AS one", "get(sides, 1) AS others")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
    )


def build_connectivity_edges(tiles: DataFrame, min_baskets: int) -> DataFrame:
    """Return edges ``(src, dst)`` with the same connectivity as all pairs sharing at least ``min_baskets`` baskets.

    For a threshold of one, a star around each basket's minimum item is enough, so no pairs are generated. For
    higher thresholds, the largest ``min_baskets - 1`` baskets cannot qualify a pair on their own. They are
    therefore excluded from pair generation and only looked up for the pairs that the other baskets produce.
    """
    multi_tile_baskets = tiles.filter("tiles > 1")
    if min_baskets <= 1:
        centres = multi_tile_baskets.groupBy("basket").agg(
            F.expr("min(get(items, 0)) AS centre")
        )
        stars = tiles.join(centres, "basket", "left")
        return stars.selectExpr(
            "coalesce(centre, get(items, 0)) AS src", "explode(items) AS dst"
        )
    largest_baskets = (
        multi_tile_baskets.select("basket", "tiles")
        .distinct()
        .orderBy(F.desc("tiles"), "basket")
        .take(min_baskets - 1)
    )
    is_excluded = F.col("basket").isin([row["basket"] for row in largest_baskets])
    excluded_lines = tiles.filter(is_excluded).selectExpr(
        "basket", "explode(items) AS item"
    )
    excluded_baskets_by_item = excluded_lines.groupBy("item").agg(
        F.expr("collect_list(basket) AS baskets")
    )
    return (
        count_item_pairs(tiles.filter(~is_excluded))
        .filter(f"order_count >= {min_baskets - len(largest_baskets)}")
        .join(excluded_baskets_by_item.toDF("item_a", "of_a"), "item_a", "left")
        .join(excluded_baskets_by_item.toDF("item_b", "of_b"), "item_b", "left")
        .filter(
            f"order_count + coalesce(array_size(array_intersect(of_a, of_b)), 0) >= {min_baskets}"
        )
        .selectExpr("item_a AS src", "item_b AS dst")
    )


def compute_pair_totals(tiles: DataFrame) -> DataFrame:
    """Return ``(item, pair_total, total)``: the number of pairs each item occurs in, and the sum over all items.

    The item in a single-item basket counts as paired with itself. A basket with a null item adds one to ``total``.
    """
    basket_sizes = (
        tiles.filter("tiles > 1")
        .groupBy("basket")
        .agg(F.expr("sum(size(items)) AS basket_size"))
    )
    totals = materialize(
        tiles.join(basket_sizes, "basket", "left")
        .selectExpr(
            "greatest(coalesce(basket_size, size(items)) - 1, 1) AS partners",
            "explode(if(has_null, concat(items, array(NULL)), items)) AS item",
        )
        .groupBy("item")
        .agg(F.expr("sum(if(item IS NULL, 1, partners)) AS pair_total"))
    )
    item_count, grand_total = totals.selectExpr(
        "count(*)", "coalesce(sum(pair_total), 0)"
    ).first()
    return broadcast_if_small(
        totals.filter("item IS NOT NULL").selectExpr("*", f"{grand_total}L AS total"),
        item_count,
    )


def with_lift(pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``total_a``, ``total_b``, ``total`` and the unrounded ``exact_lift`` to pair counts."""
    return (
        pairs.join(
            totals.selectExpr("item AS item_a", "pair_total AS total_a"), "item_a"
        )
        .join(
            totals.selectExpr("item AS item_b", "pair_total AS total_b", "total"),
            "item_b",
        )
        .selectExpr(
            "item_a",
            "item_b",
            "order_count",
            "total_a",
            "total_b",
            "total",
            "double(order_count) * total / (double(total_a) * total_b) AS exact_lift",
        )
    )


def compute_pair_lift(lines: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return every unordered pair of items that share a basket, with its counts and lift."""
    tiles = build_basket_tiles(lines, basket_col, item_col)
    return with_lift(count_item_pairs(tiles), compute_pair_totals(tiles))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row of ``with_lift`` as both (a, b) and (b, a), without computing the pairs twice."""
    return pairs.selectExpr(
        """inline(array(
            struct(item_a, item_b, order_count, total_a, total_b),
            struct(item_b AS item_a, item_a AS item_b, order_count, total_b AS total_a, total_a AS total_b)
        ))""",
        "total",
        "exact_lift",
    )


def compute_association_rules(pairs: DataFrame) -> DataFrame:
    """Compute support, confidence and lift to four decimal places for both directions of ``compute_pair_lift`` pairs.

    The denominators are sums of pair counts, not basket counts. ``lift`` is the quotient of the rounded
    ``confidence`` and ``denominator_lift``, so it is null when ``denominator_lift`` rounds to zero;
    ``exact_lift`` is not affected by rounding.
    """
    ratios = {
        "support": scaled_ratio("order_count", "total", 10_000),
        "confidence": scaled_ratio("order_count", "total_a", 10_000),
        "denominator_lift": scaled_ratio("total_b", "total", 10_000),
    }
    rules = symmetrize_pairs(pairs).withColumns(ratios)
    return rules.withColumn(
        "lift", scaled_ratio("confidence", "denominator_lift", 10_000)
    ).selectExpr(
        "item_a",
        "item_b",
        "order_count",
        "total_a",
        "total_b",
        "total",
        *[f"{name} / 10000D AS {name}" for name in [*ratios, "lift"]],
        "exact_lift",
    )
