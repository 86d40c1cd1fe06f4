"""The order fact table and the reports on orders and outlets."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.dates import parse_day_first
from gleanery.functions.numbers import (
    MONEY_TOTAL_TYPE,
    parse_decimal_comma,
    rounded_quotient,
)
from gleanery.functions.text import strip
from gleanery.operators.relational import conform_to_schema, update_from_lookup
from gleanery.sources.tables import create_lookup_table

FACT_SCHEMA = "order_id bigint, order_date date, user_id bigint, product_id bigint, revenue decimal(18,2)"

# Orders that are stock transfers, not purchases, and would distort shares and targets.
BULK_ORDER_IDS = (7001094580,)

# (city, latitude, longitude) for each city served.
CITY_COORDINATES = (
    ("São Paulo", -23.6824124, -46.5952992),
    ("Campinas", -22.8948207, -47.1958509),
    ("Rio de Janeiro", -22.913158, -43.7756581),
)


def parse_order_lines(raw_df: DataFrame) -> DataFrame:
    """Parse the raw export into the fact schema and deduplicate, including rows that differ only in formatting.

    Unparseable dates and revenues become null; their rows are kept.
    """
    trimmed_df = raw_df.withColumns(
        {"order_date": strip("order_date"), "revenue": strip("revenue")}
    )
    parsed_df = trimmed_df.withColumns(
        {
            "order_date": parse_day_first("order_date"),
            "revenue": parse_decimal_comma("revenue"),
        }
    )
    return conform_to_schema(parsed_df, FACT_SCHEMA).distinct()


def exclude_orders(order_lines: DataFrame, excluded_ids: Collection[int]) -> DataFrame:
    return (
        order_lines.filter(~F.col("order_id").isin(list(excluded_ids)))
        if excluded_ids
        else order_lines
    )


def with_coordinates(outlets: DataFrame, cities: DataFrame | None = None) -> DataFrame:
    """Look up latitude and longitude in ``cities`` by trimmed city name; unmatched outlets keep their values."""
    if cities is None:
        schema = "city string, latitude double, longitude double"
        cities = create_lookup_table(outlets.sparkSession, CITY_COORDINATES, schema)
    return update_from_lookup(outlets, cities, "city", strip("city"))


def compute_order_sizes(order_lines: DataFrame) -> DataFrame:
    """Count lines and distinct products per order, sorted by line count descending."""
    return (
        order_lines.groupBy("order_id")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT product_id) AS item_count"),
        )
        .orderBy(F.desc("line_count"), "order_id")
    )


def compare_revenue_to_target(
    order_lines: DataFrame, outlets: DataFrame, reset_yearly: bool = False
) -> DataFrame:
    """Compare each outlet's monthly revenue to its target, with overall and running aggregates.

    Months without order lines produce no row and do not count toward the running target. Running aggregates
    continue across years unless ``reset_yearly`` is set. Lines are pre-aggregated by month, so each window
    partition has one row per month regardless of the outlet's order volume.
    """
    monthly_df = (
        order_lines.groupBy("user_id", F.expr("trunc(order_date, 'month') AS month"))
        .agg(F.expr("sum(revenue) AS revenue"))
        .join(
            outlets.selectExpr("user_id", "monthly_revenue_target AS monthly_target"),
            "user_id",
            "left",
        )
    )
    outlet_window = "OVER (PARTITION BY user_id)"
    running_window = f"OVER (PARTITION BY user_id{', year(month)' if reset_yearly else ''} ORDER BY month)"
    totals_df = monthly_df.selectExpr(
        "*",
        f"sum(revenue) {outlet_window} AS all_revenue",
        f"count(revenue) {outlet_window} AS all_months",
        f"cast(sum(revenue) {running_window} as {MONEY_TOTAL_TYPE}) AS running_revenue",
        f"count(revenue) {running_window} AS months",
        f"sum(monthly_target) {running_window} AS running_target",
    )
    return totals_df.select(
        "user_id",
        "month",
        "revenue",
        "monthly_target",
        F.expr("12 * monthly_target AS yearly_target"),
        rounded_quotient("all_revenue", "all_months", 2).alias("avg_revenue"),
        rounded_quotient("running_revenue", "months", 2).alias("running_avg"),
        "running_revenue",
        "running_target",
    )
