"""Job entry points for processing stored web pages. These jobs do not fetch pages."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.dates import load_timestamp
from gleanery.operators.extraction import First
from gleanery.operators.relational import conform_to_schema
from gleanery.plans.web import auctions, chords, crawl, homes, shop
from gleanery.retries import run_with_retries
from gleanery.session import run_concurrently, materialize, get_shuffle_partitions
from gleanery.sources.batches import filter_unprocessed, iter_unprocessed_batches
from gleanery.sources.delimited import DAY_FIRST_TIMESTAMP_FORMAT
from gleanery.sources.tables import read_table
from gleanery.sources.warehouse import Warehouse, log_metrics


def _read_pages(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "web_pages", spread=True).filter(
        f"kind = '{kind}'"
    )


def load_property_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selectors: homes.ListingSelectors = homes.ListingSelectors(),
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Parse the property search pages into a snapshot of listings, then append and return it.

    ``raw_listings`` retains earlier snapshots, and the append is idempotent for a given ``loaded_at``.
    The snapshot is also exported as CSV, partitioned by microzone. Cards without a numeric ID are
    written to ``rejected_cards``.
    """
    warehouse = Warehouse(spark, output_dir)
    listings = homes.listing_rows(_read_pages(spark, data_dir, "property"), selectors)
    listings = materialize(
        listings.withColumn("datetime_update", load_timestamp(loaded_at))
    )
    snapshot = materialize(
        conform_to_schema(
            listings.filter("project_id IS NOT NULL"), homes.RAW_LISTING_SCHEMA
        ).distinct()
    )
    partitioned = snapshot.repartitionByRange(
        get_shuffle_partitions(snapshot), "drill_down", "project_id"
    )
    run_concurrently(
        spark,
        lambda: warehouse.append("raw_listings", snapshot, batch=loaded_at),
        lambda: warehouse.append(
            "rejected_cards", listings.filter("project_id IS NULL"), batch=loaded_at
        ),
        lambda: warehouse.export_csv(
            "microzone_listings_csv", partitioned, partition_by=["drill_down"]
        ),
    )
    return snapshot


def microzone_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``microzones`` with each microzone's sale and rent search links, the seed URLs for a crawl."""
    zones = homes.microzones(_read_pages(spark, data_dir, "property"))
    return Warehouse(spark, output_dir).replace("microzones", zones)


def load_auction_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append auctions from new agenda pages to the raw and clean tables, and return the clean table.

    Each table skips pages it has already loaded, so the job is safe to rerun after a failure.
    """
    warehouse = Warehouse(spark, output_dir)
    pages = filter_unprocessed(
        warehouse,
        "raw_auction_events",
        _read_pages(spark, data_dir, "auction_home"),
        "page_id",
    )
    raw_df = warehouse.append("raw_auction_events", auctions.extract_raw_events(pages))
    new_events = auctions.clean_events(
        warehouse.missing("auction_events", raw_df, ["page_id"])
    )
    clean_df, raw_count, _ = run_concurrently(
        spark,
        lambda: warehouse.append("auction_events", new_events),
        raw_df.count,
        lambda: warehouse.export_csv(
            "auction_list_csv", raw_df, stamp_format=DAY_FIRST_TIMESTAMP_FORMAT
        ),
    )
    log_metrics("auction_events", raw_rows=raw_count, clean_rows=clean_df.count())
    return clean_df


def load_auction_lots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 1,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Append new lots from unprocessed pages to the raw and clean tables, and return the clean table.

    A batch's pages are marked as processed only after both writes, and both tables skip existing rows,
    so an interrupted run is safe to restart. More ``batches`` means less work is repeated on restart.
    """
    warehouse = Warehouse(spark, output_dir)
    load_ts = load_timestamp(loaded_at)
    all_pages = _read_pages(spark, data_dir, "auction_lots")
    for pages in iter_unprocessed_batches(
        warehouse, "finished_lot_pages", all_pages, "page_id", batches
    ):
        raw_lots = materialize(
            auctions.extract_raw_lots(pages).drop("fetched_at").distinct()
        )
        cleaned_lots = auctions.clean_lots(raw_lots).distinct()
        new_raw = warehouse.missing(
            "raw_auction_lots", raw_lots, raw_lots.columns
        ).withColumn("loaded_at", load_ts)
        new_clean = warehouse.missing(
            "auction_lots", cleaned_lots, cleaned_lots.columns
        )
        raw_df, clean_df = run_concurrently(
            spark,
            partial(warehouse.append, "raw_auction_lots", new_raw),
            partial(warehouse.append, "auction_lots", new_clean),
        )
        warehouse.append("finished_lot_pages", pages.select("page_id"))
    log_metrics("auction_lots", raw_rows=raw_df.count(), clean_rows=clean_df.count())
    return clean_df


def auction_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, tries: int = 5
) -> DataFrame:
    """Load auction events, then lots, and return an overview with the lot count for each auction.

    Each load is attempted up to ``tries`` times. If one fails, the other still runs, and the errors
    are raised together at the end.
    """
    warehouse = Warehouse(spark, output_dir)
    outcomes = [
        run_with_retries(
            "the agenda load",
            lambda: load_auction_events(spark, data_dir, warehouse.root),
            tries,
        ),
        run_with_retries(
            "the lot load",
            lambda: load_auction_lots(spark, data_dir, warehouse.root),
            tries,
        ),
    ]
    if failures := [error for error in outcomes if error is not None]:
        raise ExceptionGroup("The auction refresh is incomplete", failures)
    return auctions.build_auction_overview(
        warehouse.read("auction_events"), warehouse.read("auction_lots")
    )


def auction_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sales from the calendar pages of a second auction site."""
    return auctions.extract_calendar_sales(
        _read_pages(spark, data_dir, "auction_calendar")
    )


def product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the offers, with previous and current prices, from a shop's search pages."""
    return shop.extract_offers(_read_pages(spark, data_dir, "offers"))


def chord_symbol_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog of chord symbols, names, families and alternative symbols from index pages."""
    return chords.extract_chord_symbols(_read_pages(spark, data_dir, "chord_index"))


def chord_media_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the audio files and charts on chord pages, and append new audio files to the download manifest."""
    media = materialize(
        chords.extract_chord_media(_read_pages(spark, data_dir, "chord_media"))
    )
    warehouse = Warehouse(spark, output_dir)
    new_audio = warehouse.missing(
        "chord_audio_csv", media.filter("media = 'audio'"), ["page_id", "position"]
    )
    warehouse.export_csv("chord_audio_csv", new_audio, append=True)
    return media


def chord_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the page URL for every known chord and guitar tuning, flagging those already stored."""
    requests = chords.build_page_requests(read_table(spark, data_dir, "chord_catalog"))
    return crawl.with_stored_flag(
        requests, "url", read_table(spark, data_dir, "web_pages")
    )


def page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as failed, blocked, closed, not found, empty or usable, to decide what to refetch."""
    return crawl.classify_pages(read_table(spark, data_dir, "web_pages", spread=True))


def page_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crawl frontier from pagination links, flagging the URLs that are already stored."""
    frontier = crawl.extract_pagination_urls(
        read_table(spark, data_dir, "web_pages", spread=True)
    )
    return crawl.with_stored_flag(
        frontier, "next_url", read_table(spark, data_dir, "web_pages")
    )


def extract_list_links(
    spark: SparkSession,
    data_dir: str,
    container: str = "li",
    label: First = First("a"),
    href: First = First("a", "href", trim=False),
) -> DataFrame:
    """Extract links from list items, or any other ``container``, in arbitrary and possibly malformed HTML."""
    return crawl.extract_links(
        read_table(spark, data_dir, "pages", spread=True), container, label, href
    )
