"""Track the latest snapshot of each property ad from loads that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.plans.housing.listings import AD_KEYS

OFFER_KEYS = [*AD_KEYS, "title", "price", "surface"]


def aggregate_offers(snapshots: DataFrame) -> DataFrame:
    """Return when each distinct offer of each ad was first and last seen, regardless of order or duplicates."""
    seen_aggs = F.min("datetime_update").alias("first_seen"), F.max(
        "datetime_update"
    ).alias("last_seen")
    return snapshots.groupBy(*OFFER_KEYS).agg(*seen_aggs)


def summarize_ads(offers: DataFrame) -> DataFrame:
    """Return one row per ad with the offer count and distinct prices from its latest load."""
    return (
        offers.groupBy(*AD_KEYS, "last_seen")
        .agg(
            F.expr("min(first_seen) AS first_seen"),
            F.expr("count(*) AS units"),
            F.expr("sort_array(collect_set(price)) AS prices"),
        )
        .groupBy(*AD_KEYS)
        .agg(
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
            F.expr("max_by(units, last_seen) AS units"),
            F.expr("max_by(prices, last_seen) AS prices"),
        )
    )
