"""Entry points for the wholesale order, product and outlet jobs."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators.communities import louvain_communities
from gleanery.operators.cooccurrence import build_basket_tiles
from gleanery.operators.relational import concat_tables
from gleanery.plans.retail import graph, orders
from gleanery.plans.retail.orders import BULK_ORDER_IDS
from gleanery.plans.retail.products import (
    build_product_dimension,
    classify_product_roles,
)
from gleanery.session import run_concurrently, materialize, materialize_parquet
from gleanery.sources.delimited import read_csv
from gleanery.sources.reports import run_report
from gleanery.sources.tables import SCHEMAS, read_table
from gleanery.sources.warehouse import Warehouse, log_metrics


def _load_typed_lines(
    spark: SparkSession, data_dir: str, excluded_orders: Collection[int] = ()
) -> DataFrame:
    raw_lines = read_table(spark, data_dir, "order_lines", spread=True)
    return orders.parse_order_lines(orders.exclude_orders(raw_lines, excluded_orders))


def load_order_export(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Load the semicolon-delimited CSV export of order lines and overwrite the typed table ``fact_orders``."""
    raw_lines = read_csv(spark, export_dir, SCHEMAS["order_lines"], multiline=multiline)
    fact_orders = Warehouse(spark, output_dir).replace(
        "fact_orders", orders.parse_order_lines(raw_lines)
    )
    log_metrics("fact_orders", rows=fact_orders.count())
    return fact_orders


def geocode_outlets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cities: DataFrame | None = None,
) -> DataFrame:
    """Update the ``dim_outlet`` table with the coordinates of each outlet's city.

    The set of outlets comes from the current input. ``cities`` has the columns ``(city, latitude, longitude)``;
    outlets in other cities keep their previously stored coordinates.
    """
    warehouse = Warehouse(spark, output_dir)
    outlets = read_table(spark, data_dir, "outlets")
    if warehouse.exists("dim_outlet"):
        coordinates = warehouse.read("dim_outlet").drop(
            *outlets.drop("user_id").columns
        )
        outlets = outlets.join(coordinates, "user_id", "left")
    return warehouse.replace("dim_outlet", orders.with_coordinates(outlets, cities))


def order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders from largest to smallest, to identify bulk orders that should be excluded."""
    return orders.compute_order_sizes(_load_typed_lines(spark, data_dir))


def monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "month",
) -> DataFrame:
    """Report revenue per month from the stored fact table, and export it as CSV for spreadsheets.

    The fact table is built first if it does not exist. ``period`` may also be week, quarter or year.
    """
    warehouse = Warehouse(spark, output_dir)
    fact_orders = warehouse.stage(
        "fact_orders", lambda: _load_typed_lines(spark, data_dir)
    )
    sql_path = resources.files(__package__) / "revenue_by_period.sql"
    revenue = materialize(
        run_report(spark, sql_path, {"fact_orders": fact_orders}, {"period": period})
    )
    warehouse.export_csv("monthly_revenue_csv", revenue, decimal_comma=True)
    return revenue


def target_tracking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    excluded_orders: Collection[int] = BULK_ORDER_IDS,
    reset_yearly: bool = False,
) -> DataFrame:
    """Track each outlet's monthly and cumulative revenue against its target, for the sales dashboard."""
    lines = _load_typed_lines(spark, data_dir, excluded_orders)
    tracking = orders.compare_revenue_to_target(
        lines, read_table(spark, data_dir, "outlets"), reset_yearly
    )
    return Warehouse(spark, output_dir).replace(
        "target_tracking",
        materialize(tracking),
        partition_by=["month"],
        cluster_by=["user_id"],
    )


def item_affinity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute association rules (support, confidence and lift) for each pair of products that share an order."""
    rules = graph.compute_product_rules(read_table(spark, data_dir, "order_lines"))
    return Warehouse(spark, output_dir).replace(
        "item_affinity", rules, cluster_by=["product_a", "product_b"]
    )


def category_affinity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute association rules between product categories."""
    lines = read_table(spark, data_dir, "order_lines")
    products = read_table(spark, data_dir, "products")
    return Warehouse(spark, output_dir).replace(
        "category_affinity",
        graph.compute_category_rules(lines, products),
        cluster_by=["category_a", "category_b"],
    )


def item_roles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    excluded_orders: Collection[int] = BULK_ORDER_IDS,
) -> DataFrame:
    """Assign each product a commercial role based on its purchase frequency and basket share."""
    lines = _load_typed_lines(spark, data_dir, excluded_orders)
    roles = classify_product_roles(lines, read_table(spark, data_dir, "products"))
    return Warehouse(spark, output_dir).replace("item_roles", roles)


def product_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the product graph into communities and connected components."""
    lines = read_table(spark, data_dir, "order_lines")
    clusters = graph.cluster_products(graph.build_product_edges(lines))
    clusters = Warehouse(spark, output_dir).replace("product_clusters", clusters)
    log_metrics("product_clusters", **graph.count_clusters(clusters, lines))
    return clusters


def product_components(
    spark: SparkSession, data_dir: str, min_orders: Sequence[int] = (1, 10)
) -> DataFrame:
    """Find the connected components of the product graph at each shared-order threshold in ``min_orders``."""
    tiles = build_basket_tiles(
        read_table(spark, data_dir, "order_lines"), "order_id", "product_id"
    )
    return concat_tables(
        *run_concurrently(
            spark, *[partial(graph.components_at, tiles, n) for n in min_orders]
        )
    )


def affinity_edge_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the undirected product graph for plotting, with dense vertex codes and scaled weights."""
    return graph.scale_edges(
        graph.build_product_edges(read_table(spark, data_dir, "order_lines"))
    )


def cluster_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift between product communities."""
    lines = read_table(spark, data_dir, "order_lines")
    return graph.find_community_partners(
        lines,
        materialize_parquet(louvain_communities(graph.build_product_edges(lines))),
    )


def product_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    excluded_orders: Collection[int] = BULK_ORDER_IDS,
    cluster_names: DataFrame | None = None,
    macro_names: DataFrame | None = None,
    resume: bool = True,
) -> DataFrame:
    """Run the full retail pipeline, from raw order lines to a product dimension with sales, role and clusters.

    Each stage is saved as a table. If the last run with this ``output_dir`` did not finish, the job resumes from
    its completed stages, unless ``resume`` is false. After a completed run, all stages are rebuilt from the input.
    """
    warehouse = Warehouse(spark, output_dir)
    stage = partial(
        warehouse.stage, rebuild=not resume, run=warehouse.next_run("dim_product")
    )
    products = read_table(spark, data_dir, "products")
    fact_orders = stage("fact_orders", lambda: _load_typed_lines(spark, data_dir))
    purchases = orders.exclude_orders(fact_orders, excluded_orders)

    def run_cluster_stages() -> DataFrame:
        rules = stage(
            "item_affinity",
            lambda: graph.compute_product_rules(fact_orders),
            ["product_a", "product_b"],
        )
        return stage(
            "product_clusters",
            lambda: graph.cluster_products(graph.rules_to_edges(rules)),
        )

    clusters, roles = run_concurrently(
        spark,
        run_cluster_stages,
        lambda: stage(
            "item_roles", lambda: classify_product_roles(purchases, products)
        ),
    )
    dimension = build_product_dimension(
        products, purchases, roles, clusters, cluster_names, macro_names
    )
    return warehouse.replace("dim_product", dimension, cluster_by=["product_id"])
