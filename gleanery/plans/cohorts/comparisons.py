"""Outcome rates, per-capita rankings and cumulative gaps. Events are aggregated per entity before joining."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import MONEY_TOTAL_TYPE, is_finite


def compute_outcome_rates(
    cohort: DataFrame, orders: DataFrame, group_col: str, outcome: Column
) -> DataFrame:
    """Compute the count and percentage of the cohort's orders and customers with the outcome, per ``group_col``."""
    per_customer = orders.groupBy(F.expr("o_custkey AS c_custkey")).agg(
        F.expr("count(*) AS orders"), F.count_if(outcome).alias("outcomes")
    )
    return (
        cohort.join(per_customer, "c_custkey")
        .groupBy(group_col)
        .agg(
            F.expr("sum(orders) AS cohort_orders"),
            F.expr("sum(outcomes) AS outcome_orders"),
            F.expr("100 * sum(outcomes) / sum(orders) AS order_percent"),
            F.expr("count(*) AS cohort_customers"),
            F.expr("count_if(outcomes > 0) AS outcome_customers"),
            F.expr("100 * count_if(outcomes > 0) / count(*) AS customer_percent"),
        )
    )


def rank_nations_per_capita(
    events: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    top_n: int,
) -> DataFrame:
    """Return the ``top_n`` nations ranked by ``events`` (line items) per hundred customers."""
    per_order = events.groupBy(F.expr("l_orderkey AS o_orderkey")).agg(
        F.expr("count(*) AS events")
    )
    per_customer = (
        orders.join(per_order, "o_orderkey")
        .groupBy(F.expr("o_custkey AS c_custkey"))
        .agg(F.expr("sum(events) AS events"))
    )
    top_nations = (
        customers.join(per_customer, "c_custkey", "left")
        .groupBy(F.expr("c_nationkey AS n_nationkey"))
        .agg(
            F.expr("coalesce(sum(events), 0) AS event_count"),
            F.expr("count(*) AS population"),
        )
        .join(nations, "n_nationkey")
        .selectExpr(
            "n_nationkey",
            "n_name",
            "event_count",
            "population",
            "100 * event_count / population AS per_hundred",
        )
        .orderBy(F.desc("per_hundred"), "n_nationkey")
        .limit(top_n)
    )
    # The unpartitioned window is safe because it runs on at most top_n rows.
    return top_nations.selectExpr(
        "row_number() OVER (ORDER BY per_hundred DESC, n_nationkey) AS rank", "*"
    )


def compute_cumulative_gap(
    orders: DataFrame, priorities: Mapping[str, str], threshold: float
) -> DataFrame:
    """Return the days on which two priorities' cumulative order values differ by more than ``threshold``.

    ``priorities`` maps two output column names to order priorities. Only days on which both have orders
    are compared. Cumulative sums run over daily totals, so window size is bounded by the number of days.
    """
    (first_col, first_priority), (second_col, second_priority) = priorities.items()
    daily_totals = (
        orders.filter(
            F.col("o_orderpriority").isin(first_priority, second_priority)
            & is_finite("o_totalprice")
        )
        .filter("o_orderdate IS NOT NULL")
        .groupBy(
            F.expr("date(o_orderdate) AS day"),
            (F.col("o_orderpriority") == first_priority).alias("is_first"),
        )
        .agg(
            F.expr(
                f"cast(sum(cast(o_totalprice as {MONEY_TOTAL_TYPE})) as {MONEY_TOTAL_TYPE}) AS amount"
            )
        )
        .selectExpr(
            "*",
            f"cast(sum(amount) OVER (PARTITION BY is_first ORDER BY day) as {MONEY_TOTAL_TYPE}) AS total",
        )
    )
    pivot_exprs = [
        F.expr(f"max({value_col}) FILTER (WHERE {condition}) AS {name}{suffix}")
        for value_col, suffix in {"amount": "", "total": "_total"}.items()
        for name, condition in {
            first_col: "is_first",
            second_col: "NOT is_first",
        }.items()
    ]
    return (
        daily_totals.groupBy("day")
        .agg(*pivot_exprs)
        .withColumn(
            "gap",
            F.expr(
                f"cast({first_col}_total - {second_col}_total as {MONEY_TOTAL_TYPE})"
            ),
        )
        .filter(f"abs(gap) > {threshold}BD")
        .withColumn(
            "leader",
            F.when(F.expr("gap > 0"), first_priority).otherwise(second_priority),
        )
    )
