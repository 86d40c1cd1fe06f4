"""Streaming job entry points. Each processes the new files in ``arrivals_dir`` and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.plans.scores.predictions import (
    TONES,
    argmax_tone,
    filter_valid_scores,
    with_prediction,
)
from gleanery.plans.vehicles.prices import REQUEST_KEYS, price_answers
from gleanery.plans.web.auctions import CLEAN_LOT_COLUMNS, clean_lots, extract_raw_lots
from gleanery.sources.tables import SCHEMAS
from gleanery.sources.warehouse import Warehouse
from gleanery.streaming import listings, sound
from gleanery.streaming.sinks import (
    MAX_BATCH_BYTES,
    KeyedTable,
    append_stream,
    read_parquet_stream,
)
from gleanery.streaming.timelines import upsert_runs
from gleanery.streaming.windows import TumblingWindows


def ingest_vehicle_prices(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Append each incoming price response and its outcome to ``price_answers``."""
    responses = price_answers(
        read_parquet_stream(
            spark, arrivals_dir, SCHEMAS["vehicle_responses"], batch_bytes
        )
    )
    outcomes = responses.select("response_id", *REQUEST_KEYS, "outcome", "price")
    return append_stream(outcomes, Warehouse(spark, output_dir), "price_answers")


def accumulate_auction_lots(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Upsert the distinct lots from incoming pages into ``seen_lots``, with first-seen and last-seen timestamps."""
    pages = read_parquet_stream(spark, arrivals_dir, SCHEMAS["web_pages"], batch_bytes)
    lots = (
        clean_lots(extract_raw_lots(pages.filter("kind = 'auction_lots'")))
        .groupBy(*CLEAN_LOT_COLUMNS)
        .agg(
            F.expr("min(fetched_at) AS first_seen"),
            F.expr("max(fetched_at) AS last_seen"),
        )
    )
    return KeyedTable(
        Warehouse(spark, output_dir), "seen_lots", CLEAN_LOT_COLUMNS
    ).follow(lots)


def track_latest_listings(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Upsert offers into ``seen_offers`` and return the latest snapshot of each ad.

    An older load that arrives late only affects ``first_seen``.
    """
    snapshots = read_parquet_stream(
        spark, arrivals_dir, SCHEMAS["listing_snapshots"], batch_bytes
    )
    table = KeyedTable(Warehouse(spark, output_dir), "seen_offers", listings.OFFER_KEYS)
    return listings.summarize_ads(table.follow(listings.aggregate_offers(snapshots)))


def measure_signal_windows(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Compute per-second signal levels from incoming audio packets and upsert them into ``signal_windows``."""
    levels = sound.compute_levels_per_second(
        read_parquet_stream(spark, arrivals_dir, sound.PACKET_SCHEMA, batch_bytes)
    )
    return KeyedTable(
        Warehouse(spark, output_dir), "signal_windows", ["clip_id", "sec"]
    ).follow(levels)


def monitor_classifier(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    batch_bytes: int = MAX_BATCH_BYTES,
    max_lateness: str | None = None,
) -> DataFrame:
    """Upsert a live classifier's hourly accuracy and log loss into ``hourly_quality``, including late rows."""
    scores = read_parquet_stream(
        spark, arrivals_dir, SCHEMAS["segment_scores"], batch_bytes
    )
    hourly_metrics = sound.hourly_quality(scores, max_lateness)
    return KeyedTable(Warehouse(spark, output_dir), "hourly_quality", ["hour"]).follow(
        hourly_metrics
    )


def follow_tone_changes(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Append a row to ``tone_changes`` whenever a live recording's predicted tone changes.

    A recording's segments may be out of order within a batch, but not across batches. Segments at or before the
    last second processed in an earlier batch, including duplicates, are skipped and their count is logged.
    """
    scores = read_parquet_stream(
        spark, arrivals_dir, SCHEMAS["segment_scores"], batch_bytes
    )
    return sound.record_tone_changes(
        scores, Warehouse(spark, output_dir), "tone_changes"
    )


def track_tone_runs(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Upsert each live recording's runs of the same predicted tone into ``tone_runs``, regardless of arrival order.

    Gaps do not end a run. A late segment can start, extend or split a run, and stored runs are updated to match.
    """
    scores = with_prediction(
        read_parquet_stream(spark, arrivals_dir, SCHEMAS["segment_scores"], batch_bytes)
    )
    segments = scores.filter("sec IS NOT NULL").selectExpr(
        "recording_id", "sec AS place", "predicted AS label"
    )
    return upsert_runs(
        segments, Warehouse(spark, output_dir), "tone_runs", ["recording_id"]
    ).selectExpr(
        "recording_id",
        "int(first) AS sec",
        "int(last) AS last_sec",
        "label AS predicted",
        "previous",
        "length AS segments",
    )


def pool_tone_windows(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    duration: str = "10 seconds",
    lateness: str = "1 hour",
    has_ended: bool = False,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Average each live recording's logits over tumbling windows of ``played_at`` and predict each window's tone.

    A window is appended to ``tone_windows`` once event time is ``lateness`` past its end, or when ``has_ended``
    is set. Segments that arrive after that are written to ``tone_windows_late`` and merged into the result.
    """
    scores = filter_valid_scores(
        read_parquet_stream(spark, arrivals_dir, SCHEMAS["segment_scores"], batch_bytes)
    )
    windows = TumblingWindows(
        Warehouse(spark, output_dir),
        "tone_windows",
        ["recording_id"],
        "sec",
        len(TONES),
        duration,
        lateness,
    )
    pooled = windows.follow(
        scores.selectExpr("*", "played_at AS time", "logits AS vector"), has_ended
    )
    return pooled.withColumn("predicted", argmax_tone("means")).selectExpr(
        "recording_id",
        "window_start",
        "count AS segments",
        "means AS mean_logits",
        "predicted",
        "late_count AS late_segments",
    )
