"""Extract listings and microzones from a property site's search pages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import parse_integer
from gleanery.functions.text import extract_group, remove, strip
from gleanery.functions.urls import query_parameter
from gleanery.operators.extraction import Each, First, extract, extract_records

RAW_LISTING_SCHEMA = """
    project_id bigint, deal string, ads_title string, link string, image string, title string, price string,
    surface string, bathrooms string, floor string, rooms string, page bigint, neighborhood string,
    drill_down string, datetime_update timestamp_ntz"""

# Icon that identifies each feature on a card without units. Only the leading features describe the property.
FEATURE_ICONS = {
    "surface": "#size",
    "bathrooms": "#bath",
    "floor": "#stairs",
    "rooms": "#planimetry",
}
LEADING_FEATURES = 4


@dataclass(frozen=True)
class ListingSelectors:
    """CSS selectors for the listing fields on a search page. Sites change these often."""

    card: str = "ul.results li.result"
    identity: str = ".card"
    anchor: str = "a"
    unit: str = ".unit"
    image: str = "img"
    title: str = ".title"
    price: str = ".price"
    feature: str = ".feature"
    icon: str = "use"


def listing_rows(
    pages: DataFrame, selectors: ListingSelectors = ListingSelectors()
) -> DataFrame:
    """Return one row per unit on a project card, or one row per card if it has no units.

    ``project_id`` is null when ``card_id`` is not numeric.
    """

    def build_property_fields(feature_type: First) -> dict:
        return {
            "image": First(selectors.image, "src"),
            "title": First(selectors.title),
            "price": First(selectors.price),
            "features": Each(
                selectors.feature, {"type": feature_type, "text": First()}
            ),
        }

    fields = {
        "card_id": First(selectors.identity, "id"),
        "link": First(selectors.anchor, "href"),
        "ads_title": First(selectors.anchor, "title"),
        "whole": build_property_fields(First(selectors.icon, "xlink:href")),
        "units": Each(
            selectors.unit, build_property_fields(First(attribute="data-type"))
        ),
    }
    page = F.coalesce(
        parse_integer(query_parameter("url", "pag"), "bigint"), F.lit(1)
    ).alias("page")
    source_df = pages.select(
        "page_id",
        page,
        "context.deal",
        "context.neighborhood",
        "context.drill_down",
        "html",
    )
    listings = extract_records(source_df, selectors.card, fields).selectExpr(
        "* EXCEPT (whole, units)",
        "size(units) > 0 AS is_unit",
        "inline(if(size(units) > 0, units, array(whole)))",
    )
    features_expr = f"if(is_unit, features, slice(features, 1, {LEADING_FEATURES}))"
    feature_cols = {
        name: F.expr(
            f"try_element_at(filter({features_expr}, f -> f.type = if(is_unit, '{name}', '{icon}')), -1).text"
        )
        for name, icon in FEATURE_ICONS.items()
    }
    cleaned_cols = {
        "project_id": extract_group("card_id", r"^[0-9]{1,18}\z", 0).cast("bigint"),
        "price": strip(remove("price", r"[€\xA0.]")),
    }
    return listings.withColumns(feature_cols | cleaned_cols).drop("features", "is_unit")


def microzones(pages: DataFrame) -> DataFrame:
    """Return the distinct microzones listed in the last breadcrumb, with their sale and rent search links."""
    zone_fields = {
        "drill_down": First(),
        "sale_link": First(attribute="href", trim=False),
    }
    fields = {"crumbs": Each("ul.crumbs li", Each("a.zone", zone_fields))}
    return (
        extract(pages.select("context.neighborhood", "html"), fields)
        .selectExpr("neighborhood", "inline(try_element_at(crumbs, -1))")
        .distinct()
        .selectExpr(
            "*",
            "replace(replace(sale_link, 'vendita-case', 'affitto-case'), 'pt/') AS rent_link",
        )
    )
