"""Entry points for processing property ad snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.dates import load_timestamp
from gleanery.plans.housing import listings, yields
from gleanery.plans.web.homes import ListingSelectors
from gleanery.plans.web.jobs import load_property_listings
from gleanery.session import run_concurrently, materialize, use_small_arrow_batches
from gleanery.sources.tables import read_table
from gleanery.sources.warehouse import Warehouse

# Timestamp of the first monthly load after the stored snapshots.
NEXT_LOAD_TIME = datetime(2024, 11, 1)


def _load_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    # Materialize to block predicate pushdown, which would parse every old snapshot to evaluate later filters.
    return materialize(
        listings.get_current_listings(read_table(spark, data_dir, "listing_snapshots"))
    )


def _write_listings_by_deal(warehouse: Warehouse, current_listings: DataFrame) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(
            "sale_listings", current_listings.filter("deal = 'sale'")
        ),
        lambda: warehouse.write(
            "rent_listings", current_listings.filter("deal = 'rent'")
        ),
    )


def clean_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ``sale_listings`` and ``rent_listings`` tables from the latest snapshot of each ad."""
    current_listings = _load_current_listings(spark, data_dir)
    _write_listings_by_deal(Warehouse(spark, output_dir), current_listings)
    return current_listings


def gross_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of yearly rent to purchase price per neighbourhood, microzone and property type."""
    return yields.compute_gross_yields(_load_current_listings(spark, data_dir))


def banded_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rental return per square metre by size band, imputing nulls from progressively wider areas."""
    return yields.compute_banded_yields(_load_current_listings(spark, data_dir))


def comparable_rents(
    spark: SparkSession,
    data_dir: str,
    surface_from: str = "0.8 * surface",
    surface_to: str = "1.2 * surface",
) -> DataFrame:
    """Estimate each sale listing's rent and yield from similarly sized rentals in its neighbourhood.

    ``surface_from`` and ``surface_to`` are inclusive bounds on the rental's surface area, given as SQL
    expressions over the sale listing's cleaned columns.
    """
    return yields.estimate_rents(
        _load_current_listings(spark, data_dir), surface_from, surface_to
    )


def property_yield_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime = NEXT_LOAD_TIME,
    selectors: ListingSelectors = ListingSelectors(),
) -> DataFrame:
    """Load the stored search pages, rebuild the listing and yield tables, and return the yield change per cell.

    ``raw_listings`` is seeded with the earlier snapshots, which are the baseline for ``previous_yield``.
    Each ``loaded_at`` batch is appended only once and all other tables are overwritten, so the job is
    idempotent and an interrupted run can be retried.
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse.append(
        "raw_listings",
        read_table(spark, data_dir, "listing_snapshots"),
        batch="earlier_snapshots",
    )
    with use_small_arrow_batches(spark):
        load_property_listings(spark, data_dir, warehouse.root, selectors, loaded_at)
    raw_listings = warehouse.read("raw_listings")
    current_listings = materialize(listings.get_current_listings(raw_listings))
    refreshed_yields, previous_yields, *_ = run_concurrently(
        spark,
        lambda: warehouse.replace(
            "gross_yield", yields.compute_gross_yields(current_listings)
        ),
        lambda: gross_yield(spark, data_dir),
        lambda: warehouse.write(
            "banded_yield", yields.compute_banded_yields(current_listings)
        ),
        lambda: _write_listings_by_deal(warehouse, current_listings),
    )
    last_seen = raw_listings.groupBy(*listings.AD_KEYS).agg(
        F.max("datetime_update").alias("last_seen")
    )
    loaded_listings = current_listings.join(
        last_seen.filter(F.col("last_seen") == load_timestamp(loaded_at)),
        listings.AD_KEYS,
        "left_semi",
    )
    return yields.compute_yield_changes(
        refreshed_yields, previous_yields, loaded_listings
    )


def approx_listing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price and surface area quantiles per neighbourhood over the full listing history."""
    return listings.approximate_quantiles(
        read_table(spark, data_dir, "listing_snapshots")
    )


def export_listing_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheet_rows: int = listings.MAX_SHEET_ROWS,
    page_rows: int = 1000,
) -> DataFrame:
    """Export the raw listings as one CSV file per sheet, and return the ad ID range of each sheet and page."""
    numbered_df = listings.number_distinct_rows(
        read_table(spark, data_dir, "listing_snapshots")
    )
    sheets = (
        numbered_df.withColumn("sheet", F.expr(f"(line - 1) div {sheet_rows:d} + 1"))
        .repartition("deal", "sheet")
        .sortWithinPartitions("deal", "sheet", "line")
        .drop("line")
    )
    Warehouse(spark, output_dir).export_csv(
        "listing_sheets", sheets, partition_by=["deal", "sheet"], max_rows=sheet_rows
    )
    return listings.build_chunk_index(numbered_df, sorted({sheet_rows, page_rows}))
