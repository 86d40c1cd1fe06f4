"""Extract product offers from an online shop's search pages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gleanery.functions.numbers import parse_money
from gleanery.operators.extraction import First, extract_records

OFFER_SELECTOR = "li.offer"
OFFER_FIELDS = {
    "title": First(".title"),
    "original_price": First("s.previous"),
    "price": First(".current .amount"),
    "link": First("a.link", "href"),
    "photo": First("img.photo", "src"),
}


def extract_offers(pages: DataFrame) -> DataFrame:
    """Return one row per offer on each page. ``original_price`` is a discounted offer's strikethrough price."""
    offers = extract_records(
        pages.select("page_id", "html"), OFFER_SELECTOR, OFFER_FIELDS
    )
    return offers.withColumns(
        {name: parse_money(name) for name in ("original_price", "price")}
    )
