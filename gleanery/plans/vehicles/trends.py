"""Trend fitting and forward filling for each vehicle's sparse, irregularly spaced monthly prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.dates import parse_month_name
from gleanery.functions.text import strip
from gleanery.operators.curves import fit_exponential_curves
from gleanery.operators.ranges import range_join
from gleanery.operators.relational import join_null_safe, keep_last
from gleanery.plans.vehicles.catalog import VEHICLE_KEYS
from gleanery.session import materialize_parquet

DAYS_PER_YEAR = 365.25
# The curve has two parameters, so two data points would always give a perfect fit.
MIN_MONTHS = 3


def parse_price_months(history_df: DataFrame) -> DataFrame:
    """Parse months like ``julho de 2023``, keeping only rows with a valid month and a positive price."""
    month = parse_month_name(strip("reference_month"), " de ")
    dated_df = history_df.select(
        *VEHICLE_KEYS, "response_id", month.alias("month"), "price"
    )
    return dated_df.filter("price > 0 AND year(month) >= 1000")


def fit_price_trends(prices_df: DataFrame) -> DataFrame:
    """Fit ``a * exp(b * years since first_month)`` per vehicle and compute the residual of the latest price."""
    prices_df = materialize_parquet(prices_df)
    first_months_df = prices_df.groupBy(*VEHICLE_KEYS).agg(
        F.min("month").alias("first_month")
    )
    points_df = join_null_safe(prices_df, first_months_df, VEHICLE_KEYS).selectExpr(
        *VEHICLE_KEYS,
        f"datediff(month, first_month) / {DAYS_PER_YEAR}D AS years",
        "double(price)",
    )
    curves_df = fit_exponential_curves(
        points_df, VEHICLE_KEYS, "years", "price"
    ).filter(f"places >= {MIN_MONTHS}")
    trends_df = join_null_safe(first_months_df, curves_df.drop("places"), VEHICLE_KEYS)
    return trends_df.withColumn("difference", F.expr("actual_last - fitted_last"))


def forward_fill_prices(prices_df: DataFrame, grid_df: DataFrame) -> DataFrame:
    """Return the as-of price and its age for each month in ``grid_df``, starting at each vehicle's first price."""
    # Prices are deduplicated to one row per month, so the number of months bounds each window partition.
    valid_until_expr = f"lead(month - 1, 1, DATE'9999-12-31') OVER (PARTITION BY {', '.join(VEHICLE_KEYS)} ORDER BY month)"
    monthly_prices_df = keep_last(prices_df, [*VEHICLE_KEYS, "month"], ["response_id"])
    periods_df = materialize_parquet(
        monthly_prices_df.selectExpr(
            *VEHICLE_KEYS,
            "month AS priced_month",
            f"{valid_until_expr} AS valid_until",
            "price",
        )
    )
    months_df = grid_df.select(*VEHICLE_KEYS, "month_code", "month")
    return range_join(
        periods_df, months_df, VEHICLE_KEYS, "priced_month", "valid_until", "month"
    ).selectExpr(
        *months_df.columns,
        "price",
        "priced_month",
        "int(months_between(month, priced_month)) AS months_old",
    )
