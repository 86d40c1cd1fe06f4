"""Job entry points for stored vehicle price API responses."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.dates import load_timestamp
from gleanery.plans.vehicles import catalog, prices, trends
from gleanery.session import run_concurrently, materialize
from gleanery.sources.tables import read_table
from gleanery.sources.warehouse import Warehouse, log_metrics


def _publish(
    warehouse: Warehouse, table_name: str, df: DataFrame, loaded_at: datetime | None
) -> DataFrame:
    stored_df = warehouse.replace(
        table_name, df.withColumn("loaded_at", load_timestamp(loaded_at))
    )
    log_metrics(table_name, rows=stored_df.count())
    return stored_df.drop("loaded_at")


def _build_request_grid(responses_df: DataFrame, last_month: date) -> DataFrame:
    return catalog.build_history_grid(
        catalog.build_model_years(responses_df),
        catalog.parse_reference_months(responses_df),
        last_month,
    )


def _load_dated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    responses_df = read_table(spark, data_dir, "vehicle_responses", spread=True)
    return trends.parse_price_months(
        prices.get_latest_prices(prices.price_answers(responses_df))
    )


def vehicle_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Write the brand, model and year tables, and flatten them into a single model-year catalog."""
    warehouse = Warehouse(spark, output_dir)
    responses_df = read_table(spark, data_dir, "vehicle_responses")

    def write_level(endpoint: str) -> DataFrame:
        return warehouse.replace(
            f"vehicle_{endpoint}", catalog.parse_catalog_level(responses_df, endpoint)
        )

    level_dfs = run_concurrently(
        spark, *[partial(write_level, endpoint) for endpoint in catalog.CATALOG_LEVELS]
    )
    return _publish(
        warehouse, "vehicle_catalog", catalog.flatten_levels(*level_dfs), loaded_at
    )


def vehicle_history_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_month: date = catalog.LAST_MONTH,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Build the full request grid for a crawl: each model-year in every month in which it could have a price."""
    grid_df = _build_request_grid(
        read_table(spark, data_dir, "vehicle_responses"), last_month
    )
    return _publish(
        Warehouse(spark, output_dir), "vehicle_history_grid", grid_df, loaded_at
    )


def vehicle_pending_requests(
    spark: SparkSession, data_dir: str, last_month: date = catalog.LAST_MONTH
) -> DataFrame:
    """List pending price requests so that an interrupted crawl can resume without repeating completed ones."""
    responses_df = read_table(spark, data_dir, "vehicle_responses")
    months_df = catalog.get_latest_month_per_code(
        catalog.parse_reference_months(responses_df), last_month
    )
    grid_df = catalog.build_history_grid(
        catalog.build_model_years(responses_df), months_df, last_month
    )
    return prices.get_pending_requests(grid_df, prices.price_answers(responses_df))


def vehicle_price_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load price responses into a typed history table, and write failed requests to a separate table for retry."""
    warehouse = Warehouse(spark, output_dir)
    price_responses_df = materialize(
        prices.price_answers(
            read_table(spark, data_dir, "vehicle_responses", spread=True)
        )
    )
    failures_df = price_responses_df.filter("outcome = 'failed'").select(
        *prices.REQUEST_KEYS, "response_id"
    )
    history_df, _ = run_concurrently(
        spark,
        lambda: _publish(
            warehouse,
            "vehicle_price_history",
            prices.get_latest_prices(price_responses_df),
            loaded_at,
        ),
        lambda: warehouse.write("vehicle_price_failures", failures_df),
    )
    return history_df


def vehicle_current_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Look up the price of every model-year in the catalog for the API's latest reference month."""
    responses_df = read_table(spark, data_dir, "vehicle_responses")
    latest_month_code = catalog.max_month_code(
        catalog.parse_reference_months(responses_df)
    )
    current_prices_df = prices.get_prices_for_month(
        catalog.build_model_years(responses_df),
        prices.price_answers(responses_df),
        latest_month_code,
    )
    return _publish(
        Warehouse(spark, output_dir),
        "vehicle_current_prices",
        current_prices_df,
        loaded_at,
    )


def vehicle_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential curve to each vehicle's prices and report the residual of its latest price."""
    return trends.fit_price_trends(_load_dated_prices(spark, data_dir))


def vehicle_prices_in_force(
    spark: SparkSession, data_dir: str, last_month: date = catalog.LAST_MONTH
) -> DataFrame:
    """Forward-fill gaps in the price history, so each price applies until the vehicle's next one."""
    grid_df = _build_request_grid(
        read_table(spark, data_dir, "vehicle_responses"), last_month
    )
    return trends.forward_fill_prices(_load_dated_prices(spark, data_dir), grid_df)
