"""Crawl state: classify stored pages and discover the URLs they link to."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import extract_group
from gleanery.functions.urls import resolve_url, url_host
from gleanery.operators.extraction import Count, Each, First, extract, extract_records
from gleanery.plans.web import auctions, chords, homes, shop

# CSS selector that matches the records on each kind of page.
RECORD_SELECTORS = {
    "property": homes.ListingSelectors.card,
    "auction_home": auctions.EVENT_SELECTOR,
    "auction_lots": auctions.LOT_SELECTOR,
    "auction_calendar": "table#calendar a",
    "offers": shop.OFFER_SELECTOR,
    "chord_index": chords.INDEX_ROW_SELECTOR,
    "chord_media": "audio",
}
# Host that blocked requests are redirected to.
BLOCKING_HOST = "guard.example"

_STATUS_EXPR = f"""
    CASE WHEN failed THEN 'failed'
         WHEN host = '{BLOCKING_HOST}' THEN 'blocked'
         WHEN contains(final_url, '{auctions.CLOSED_URL_MARKER}') THEN 'closed'
         WHEN notice = '{auctions.NOT_FOUND_NOTICE}' THEN 'not_found'
         WHEN records = 0 THEN 'empty'
         ELSE 'usable'
    END"""


def classify_pages(
    pages: DataFrame, selectors: Mapping[str, str] = RECORD_SELECTORS
) -> DataFrame:
    """Return each page's ``records`` count and ``status``: the first check it fails, or ``usable``."""
    fields = {
        "notice": auctions.NOTICE_FIELD,
        "counts": {kind: Count(css) for kind, css in selectors.items()},
    }
    count_cases = " ".join(f"WHEN '{kind}' THEN counts.{kind}" for kind in selectors)
    responses = pages.selectExpr(
        "page_id", "kind", "final_url", "coalesce(html, '') = '' AS failed", "html"
    )
    return (
        extract(responses, fields)
        .withColumns(
            {
                "host": url_host("final_url"),
                "records": F.expr(f"CASE kind {count_cases} ELSE 0 END"),
            }
        )
        .selectExpr("page_id", "kind", f"{_STATUS_EXPR} AS status", "records")
    )


def extract_pagination_urls(pages: DataFrame) -> DataFrame:
    """Return ``(kind, next_url, sources)``: each pagination URL and the number of pages that refer to it.

    The first page of a property search gives the total page count; a shop page links only to the next page.
    """
    fields = {
        "cards": Count(RECORD_SELECTORS["property"]),
        "skips": Each(".pager .skip"),
        "numbers": Each(".pager a"),
        "next_link": First("li.next a", "href", trim=False),
    }
    paginated = pages.filter(
        "kind = 'offers' OR kind = 'property' AND NOT contains(url, '?')"
    )
    last_page_label = F.expr(
        "if(cards > 0, coalesce(try_element_at(skips, -1), try_element_at(numbers, -1)), NULL)"
    )
    pagination_cols = {
        "last_page": extract_group(last_page_label, r"^[0-9]{1,4}\z", 0).cast("int"),
        "next_link": resolve_url("url", "next_link"),
    }
    return (
        extract(paginated.select("kind", "url", "html"), fields)
        .withColumns(pagination_cols)
        .selectExpr(
            "kind",
            """explode(CASE WHEN kind = 'offers' THEN array_compact(array(next_link))
                            WHEN last_page > 1 THEN transform(sequence(2, last_page), k -> url || '?pag=' || k)
                       END) AS next_url""",
        )
        .groupBy("kind", "next_url")
        .agg(F.expr("count(*) AS sources"))
    )


def with_stored_flag(requests: DataFrame, url_col: str, pages: DataFrame) -> DataFrame:
    """Add a ``stored`` flag that is true if ``pages`` has non-empty HTML for that exact URL."""
    fetched_urls = pages.filter("html != ''").selectExpr("url AS _fetched").distinct()
    joined = requests.join(fetched_urls, F.expr(f"{url_col} = _fetched"), "left")
    return joined.selectExpr(*requests.columns, "_fetched IS NOT NULL AS stored")


def extract_links(
    pages: DataFrame, container: str, label: First, href: First
) -> DataFrame:
    """Return one row per ``container`` element, with its link resolved to an absolute URL and the link's host."""
    items = extract_records(
        pages.select("page_id", "url", "html"),
        container,
        {"label": label, "href": href},
    )
    return (
        items.withColumn("link", resolve_url("url", "href"))
        .withColumn("host", url_host("link"))
        .drop("url")
    )
