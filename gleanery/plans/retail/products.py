"""Product role classification and the product dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import rounded_quotient, scaled_ratio
from gleanery.operators.quantiles import exact_quantiles
from gleanery.operators.relational import join_null_safe
from gleanery.session import materialize

_ROLE_EXPR = """
    CASE WHEN share_of_wallet IS NULL THEN NULL
         WHEN frequency >= median_frequency AND share_of_wallet >= median_share THEN 'DESTINATION'
         WHEN frequency >= median_frequency THEN 'TRAFFIC DRIVER'
         WHEN share_of_wallet >= median_share THEN 'VALUE DRIVER'
         ELSE 'COMPLEMENTARY'
    END"""
_METRIC_COLUMNS = ["frequency", "share_of_wallet", "median_frequency", "median_share"]


def compute_frequency_and_share(order_lines: DataFrame) -> DataFrame:
    """Compute, per product, the fraction of orders containing it and its mean share of those orders' revenue.

    Per-order shares are rounded to three decimal places, and both output metrics to four.
    """
    item_totals = materialize(
        order_lines.groupBy("order_id", "product_id").agg(
            F.expr("sum(bigint(revenue * 100)) AS cents")
        )
    )
    order_totals = item_totals.groupBy("order_id").agg(
        F.expr("sum(cents) AS order_cents")
    )
    sign = F.expr("bigint(sign(cents) * sign(order_cents))")
    product_stats = (
        join_null_safe(
            item_totals.filter("product_id IS NOT NULL"), order_totals, ["order_id"]
        )
        .withColumn(
            "per_mille", sign * scaled_ratio("abs(cents)", "abs(order_cents)", 1000)
        )
        .groupBy("product_id")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("sum(per_mille) AS per_mille"),
            F.expr("count(per_mille) AS shares"),
        )
    )
    return product_stats.withColumn(
        "all_orders", order_totals.selectExpr("count(*)").scalar()
    ).select(
        "product_id",
        rounded_quotient("orders", "all_orders", 4).alias("frequency"),
        rounded_quotient("per_mille", "1000 * shares", 4).alias("share_of_wallet"),
    )


def classify_product_roles(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Classify each sold product by comparing its frequency and share of wallet to their medians."""
    metrics_df = materialize(compute_frequency_and_share(order_lines))
    unpivoted_df = metrics_df.unpivot(
        [], ["frequency", "share_of_wallet"], "measure", "value"
    )
    medians = exact_quantiles(
        unpivoted_df, ["measure"], "value", {"median": 0.5}, F.floor("value")
    ).selectExpr(
        """struct(
            max(if(measure = 'frequency', round(median, 4), NULL)) AS median_frequency,
            max(if(measure = 'share_of_wallet', round(median, 4), NULL)) AS median_share
        )"""
    )
    return (
        metrics_df.withColumn("medians", medians.scalar())
        .select("*", "medians.*")
        .withColumn("role", F.expr(_ROLE_EXPR))
        .join(products, "product_id", "left")
        .selectExpr(
            "product_id",
            "category",
            *[f"double({name}) AS {name}" for name in _METRIC_COLUMNS],
            "role",
        )
    )


def build_product_dimension(
    products: DataFrame,
    order_lines: DataFrame,
    roles: DataFrame,
    clusters: DataFrame,
    cluster_names: DataFrame | None = None,
    macro_names: DataFrame | None = None,
) -> DataFrame:
    """Return one row per sold product in ``products``, with its sales, role and clusters.

    ``cluster_names`` has columns ``(community, cluster_name)`` and ``macro_names`` has ``(macro_community,
    macro_name)``. Unnamed clusters get a default name based on their ID.
    """
    sales = (
        order_lines.groupBy("product_id")
        .agg(
            F.expr("sum(revenue) AS total_sales"),
            F.expr("count_if(revenue > 0) AS paid_lines"),
        )
        .withColumn("sales_per_line", rounded_quotient("total_sales", "paid_lines", 2))
    )
    dimension = (
        roles.join(products, "product_id", "left_semi")
        .join(sales, "product_id", "left")
        .join(clusters, "product_id", "left")
    )
    dimension = _join_name_lookup(
        dimension, "community", "cluster_name", cluster_names, "Cluster"
    )
    dimension = _join_name_lookup(
        dimension, "macro_community", "macro_name", macro_names, "Basket"
    )
    return dimension.select(
        "product_id",
        "category",
        "total_sales",
        "sales_per_line",
        *_METRIC_COLUMNS,
        "role",
        "community",
        "macro_community",
        "cluster_name",
        "macro_name",
    )


def _join_name_lookup(
    df: DataFrame,
    join_key: str,
    name_col: str,
    lookup_df: DataFrame | None,
    prefix: str,
) -> DataFrame:
    default_name = F.expr(f"'{prefix} ' || {join_key}")
    if lookup_df is None:
        return df.withColumn(name_col, default_name)
    deduped_df = (
        lookup_df.filter(f"{join_key} IS NOT NULL")
        .groupBy(join_key)
        .agg(F.min(name_col).alias(name_col))
    )
    return join_null_safe(df, deduped_df, [join_key], "left").withColumn(
        name_col, F.coalesce(name_col, default_name)
    )
