"""Extract auctions, lots and sale calendars. Raw rows hold the scraped strings; cleaned rows are typed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import (
    SPACE_PATTERN,
    extract_group,
    to_single_line,
    split_to_columns,
    strip,
)
from gleanery.functions.urls import path_segment, query_parameter, resolve_url
from gleanery.operators.extraction import (
    Each,
    First,
    extract,
    extract_records,
    explode_records,
)
from gleanery.operators.relational import keep_last

BASE_URL = "https://bids.example/"
# The site marks a closed auction in the redirect URL, and an unknown auction with an on-page notice.
CLOSED_URL_MARKER = "encerrado"
NOT_FOUND_NOTICE = "Leil\u00e3o n\u00e3o encontrado!"
NOTICE_FIELD = First("span.notice")

EVENT_SELECTOR = "ul.agenda li.auction"
EVENT_FIELDS = {
    "title": First(".title"),
    "link": First("a.link", "href"),
    "segment": First(".segment"),
    "category": First(".category"),
    "status": First(".status"),
    "misspelt_status": First(".stauts"),
}
LOT_SELECTOR = "ul.lots li[data-lot]"
LOT_FIELDS = {
    "title": First(".title"),
    "image": First("img.photo", "src"),
    "status": First(".status"),
    "current_bid": First(".bid", "title"),
    "link": First("a.link", "href"),
    "counts": First(".counts"),
}
CLEAN_LOT_COLUMNS = (
    "auction_id auction lot asset image status current_bid link visits bids".split()
)

_SEGMENT_COUNT_PATTERN = rf"(?s)^(.+){SPACE_PATTERN}\(([0-9]{{1,9}})\)\z"
_VISITS_BIDS_PATTERN = r"^Visitas: ([0-9]{1,9}) \| Lances: ([0-9]{1,9})\z"


def extract_raw_events(pages_df: DataFrame) -> DataFrame:
    """Extract one row per auction per agenda page. Duplicates are kept because each page is a snapshot."""
    events_df = extract_records(
        pages_df.select("page_id", "fetched_at", "html"), EVENT_SELECTOR, EVENT_FIELDS
    )
    events_df = events_df.withColumns(
        {name: to_single_line(name) for name in EVENT_FIELDS}
    )
    return events_df.withColumn("status", F.coalesce("status", "misspelt_status")).drop(
        "misspelt_status"
    )


def clean_events(raw_df: DataFrame) -> DataFrame:
    """Parse the auction ID from the link, and split ``Name (12)`` into a segment and a lot count."""
    segment = F.lower("segment")
    return raw_df.select(
        "page_id",
        "position",
        extract_group("link", "[0-9]+", 0).alias("auction_id"),
        "title",
        strip(extract_group(segment, _SEGMENT_COUNT_PATTERN, 1)).alias("segment"),
        extract_group(segment, _SEGMENT_COUNT_PATTERN, 2)
        .cast("int")
        .alias("lot_count"),
        "category",
        "status",
        "fetched_at",
    )


def extract_raw_lots(pages_df: DataFrame) -> DataFrame:
    """Extract one row per lot from open auction pages, with the page's ``fetched_at``."""
    open_pages_df = pages_df.filter(
        f"contains(final_url, '{CLOSED_URL_MARKER}') IS NOT TRUE"
    )
    return (
        extract(
            open_pages_df.select("fetched_at", "html"),
            {"notice": NOTICE_FIELD, "lots": Each(LOT_SELECTOR, LOT_FIELDS)},
        )
        .filter(f"notice IS DISTINCT FROM '{NOT_FOUND_NOTICE}'")
        .selectExpr("inline(lots)", "fetched_at")
        .withColumns({name: to_single_line(name) for name in LOT_FIELDS})
    )


def clean_lots(raw_df: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Split titles, parse visit and bid counts, and make links absolute. Columns not in ``LOT_FIELDS`` pass through."""
    derived_columns = {
        **split_to_columns("title", " - ", ["auction", "lot", "asset"]),
        "link": resolve_url("site", "link"),
        "visits": extract_group("counts", _VISITS_BIDS_PATTERN, 1).cast("int"),
        "bids": extract_group("counts", _VISITS_BIDS_PATTERN, 2).cast("int"),
    }
    return (
        raw_df.withColumn("site", F.lit(base_url))
        .withColumns(derived_columns)
        .withColumn("auction_id", extract_group("auction", r"(?<![0-9])[0-9]++\z", 0))
        .select(
            *CLEAN_LOT_COLUMNS,
            *[name for name in raw_df.columns if name not in LOT_FIELDS],
        )
    )


def build_auction_overview(events_df: DataFrame, lots_df: DataFrame) -> DataFrame:
    """Return the latest agenda record for each auction, with the number of distinct lots found."""
    latest_events_df = keep_last(
        events_df.filter("auction_id IS NOT NULL"),
        ["auction_id"],
        ["fetched_at", "page_id", "position"],
    )
    lot_counts_df = lots_df.groupBy("auction_id").agg(
        F.expr("count(DISTINCT lot) AS lots")
    )
    return latest_events_df.join(lot_counts_df, "auction_id", "left").selectExpr(
        "auction_id",
        "title",
        "segment",
        "lot_count",
        "fetched_at AS last_seen",
        "coalesce(lots, 0) AS lots_found",
    )


def extract_calendar_sales(pages_df: DataFrame) -> DataFrame:
    """Extract each calendar sale's location, date and link, and parse the auction ID and auctioneer from the link."""
    cell_fields = {"text": First(), "link": First("a", "data-url")}
    page_fields = {
        "sales": Each("table#calendar tr", {"cells": Each("td", cell_fields)})
    }
    data_rows = F.expr(
        "filter(sales, (sale, index) -> index > 0 AND size(sale.cells) >= 2)"
    )
    tables_df = extract(pages_df.select("page_id", "html"), page_fields).withColumn(
        "sales", data_rows
    )
    sales_df = explode_records(tables_df, "sales").selectExpr(
        "page_id",
        "position",
        "cells[0].text AS title",
        "cells[1].text AS date_text",
        "cells[1].link AS link",
    )
    return sales_df.withColumns(
        {
            "auction_id": path_segment("link", 2),
            "auctioneer": query_parameter("link", "auctioneer"),
        }
    )
