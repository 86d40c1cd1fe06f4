"""The product co-occurrence graph: edges connect products that share an order and are weighted by lift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators import cooccurrence
from gleanery.operators.communities import louvain_communities
from gleanery.operators.components import connected_components
from gleanery.operators.ordering import build_dense_codes
from gleanery.operators.quantiles import exact_quantiles
from gleanery.operators.relational import join_null_safe
from gleanery.session import run_concurrently, materialize, materialize_parquet


def compute_product_rules(lines: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for every ordered pair of products that share an order."""
    # Materialize the pairs because a clustered write reads its input twice, once to sample the range boundaries.
    rules = cooccurrence.compute_association_rules(
        materialize_parquet(
            cooccurrence.compute_pair_lift(lines, "order_id", "product_id")
        )
    )
    return rules.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


def compute_category_rules(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute association rules between categories. Lines with unknown products count only in the grand total."""
    categorised = lines.join(products, "product_id", "left")
    rules = cooccurrence.compute_association_rules(
        cooccurrence.compute_pair_lift(categorised, "order_id", "category")
    )
    return rules.withColumnsRenamed(
        {"item_a": "category_a", "item_b": "category_b"}
    ).drop("exact_lift")


def build_product_edges(lines: DataFrame) -> DataFrame:
    """Build and materialize the edge table ``(src, dst, weight)``, with ``src < dst``."""
    pairs = cooccurrence.compute_pair_lift(lines, "order_id", "product_id")
    return materialize_parquet(
        pairs.selectExpr("item_a AS src", "item_b AS dst", "exact_lift AS weight")
    )


def rules_to_edges(rules: DataFrame) -> DataFrame:
    """Convert stored ``compute_product_rules`` output to ``(src, dst, weight)`` edges, with ``src < dst``."""
    unique_pairs = rules.filter("product_a < product_b")
    return unique_pairs.selectExpr(
        "product_a AS src", "product_b AS dst", "exact_lift AS weight"
    )


def cluster_products(edges: DataFrame) -> DataFrame:
    """Assign each product in the graph its Louvain ``community`` and connected component (``macro_community``)."""
    communities, components = run_concurrently(
        edges.sparkSession,
        lambda: louvain_communities(edges),
        lambda: connected_components(edges),
    )
    return communities.join(components, "vertex").selectExpr(
        "vertex AS product_id", "community", "component AS macro_community"
    )


def count_clusters(clusters: DataFrame, lines: DataFrame) -> dict[str, int]:
    """Count the communities, the connected components and the sold products that belong to neither."""
    sold_products = (
        lines.select("product_id").filter("product_id IS NOT NULL").distinct()
    )
    counts = sold_products.join(clusters, "product_id", "left").selectExpr(
        "count_if(community = product_id) AS communities",
        "count_if(macro_community = product_id) AS components",
        "count_if(community IS NULL) AS unclustered_products",
    )
    return counts.first().asDict()


def components_at(tiles: DataFrame, min_orders: int) -> DataFrame:
    """Find connected components and their sizes, linking products that share at least ``min_orders`` orders."""
    members = connected_components(
        cooccurrence.build_connectivity_edges(tiles, min_orders)
    )
    sizes = members.groupBy("component").agg(F.expr("count(*) AS component_size"))
    return join_null_safe(members, sizes, ["component"]).selectExpr(
        f"{min_orders:d} AS min_orders",
        "vertex AS product_id",
        "component",
        "component_size",
    )


def scale_edges(edges: DataFrame, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Prepare edges for plotting: add dense vertex codes, clip weights to two quantiles and scale them to 0-1.

    Clipping prevents the extreme lifts of rarely sold products from dominating the scale.
    """
    vertices = edges.selectExpr("explode(array(src, dst)) AS vertex")
    codes, bounds = run_concurrently(
        edges.sparkSession,
        lambda: materialize(build_dense_codes(vertices, "vertex", "code")),
        lambda: exact_quantiles(
            edges, [], "weight", {"low": low, "high": high}
        ).first(),
    )
    return (
        edges.join(codes.selectExpr("vertex AS src", "code AS code_a"), "src")
        .join(codes.selectExpr("vertex AS dst", "code AS code_b"), "dst")
        .withColumns(
            {name: F.lit(bounds[name]).cast("double") for name in ("low", "high")}
        )
        .selectExpr(
            "src AS product_a",
            "dst AS product_b",
            "code_a",
            "code_b",
            "weight",
            "1 / weight AS inverse_weight",
            "(least(greatest(weight, low), high) - low) / (high - low + 1e-9) AS scaled",
            "3 * log1p(weight) AS width",
        )
    )


def find_community_partners(lines: DataFrame, communities: DataFrame) -> DataFrame:
    """Return one row per community with its products and the communities it co-occurs with in orders.

    ``communities`` has the columns ``(vertex, community)``.
    """
    members = communities.withColumnRenamed("vertex", "product_id")
    tiles = cooccurrence.build_basket_tiles(
        lines.join(members, "product_id", "left"), "order_id", "community"
    )
    totals = cooccurrence.compute_pair_totals(tiles)
    pairs = cooccurrence.symmetrize_pairs(
        cooccurrence.with_lift(cooccurrence.count_item_pairs(tiles), totals)
    )
    partner_struct = "struct(item_b AS community, order_count, exact_lift AS lift)"
    partners = pairs.groupBy(F.expr("item_a AS community")).agg(
        F.expr(f"sort_array(collect_list({partner_struct})) AS partners")
    )
    return (
        members.groupBy("community")
        .agg(F.expr("sort_array(collect_list(product_id)) AS products"))
        .join(totals.withColumnRenamed("item", "community"), "community")
        .join(partners, "community", "left")
        .withColumn("partners", F.expr("coalesce(partners, array())"))
    )
