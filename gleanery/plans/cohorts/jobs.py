"""Entry points for exploratory analysis of customers, orders and returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.numbers import is_finite
from gleanery.operators.statistics import find_extreme_buckets, two_sample_t_test
from gleanery.plans.cohorts import comparisons
from gleanery.sources.tables import read_table

URGENT, LOW = "1-URGENT", "5-LOW"
IS_RETURNED = "l_returnflag = 'R'"
LINE_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def cohort_rates(
    spark: SparkSession, data_dir: str, min_balance: float = 5000
) -> DataFrame:
    """Compute order- and customer-level urgent order rates per market segment for high-balance customers."""
    customers = read_table(spark, data_dir, "customer")
    orders = read_table(spark, data_dir, "orders")
    cohort = customers.filter(
        is_finite("c_acctbal") & (F.col("c_acctbal") >= min_balance)
    )
    return comparisons.compute_outcome_rates(
        cohort, orders, "c_mktsegment", F.col("o_orderpriority") == URGENT
    )


def per_capita_ranking(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank nations by returned line items per hundred customers, and keep the first ``top``."""
    returns = read_table(spark, data_dir, "lineitem").filter(IS_RETURNED)
    orders, customers, nations = (
        read_table(spark, data_dir, t) for t in ("orders", "customer", "nation")
    )
    return comparisons.rank_nations_per_capita(returns, orders, customers, nations, top)


def two_sample_tests(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = LINE_MEASURES
) -> DataFrame:
    """Run a two-sample t-test on each measure, comparing returned and non-returned line items."""
    return two_sample_t_test(
        read_table(spark, data_dir, "lineitem"), F.expr(IS_RETURNED), measures
    )


def cumulative_gap(
    spark: SparkSession, data_dir: str, threshold: float = 1000
) -> DataFrame:
    """Find the days on which cumulative urgent and low-priority order values differ by more than ``threshold``."""
    orders = read_table(spark, data_dir, "orders")
    return comparisons.compute_cumulative_gap(
        orders, {"urgent": URGENT, "low": LOW}, threshold
    )


def extreme_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order ages at shipment, in whole years, with the highest and lowest mean price per priority."""
    line_items = read_table(spark, data_dir, "lineitem").filter(
        is_finite("l_extendedprice")
    )
    orders = read_table(spark, data_dir, "orders")
    shipped_items = line_items.join(orders, F.expr("l_orderkey = o_orderkey")).filter(
        "l_shipdate IS NOT NULL AND o_orderdate IS NOT NULL"
    )
    age_years = "int(floor(datediff(date(l_shipdate), date(o_orderdate)) / 365))"
    return find_extreme_buckets(
        shipped_items, ["o_orderpriority"], age_years, "l_extendedprice"
    )
