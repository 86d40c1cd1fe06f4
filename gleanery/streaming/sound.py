"""Windowed aggregations and tone change detection for streaming audio and classifier scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.dates import hour_start
from gleanery.operators.relational import join_null_safe, keep_last
from gleanery.operators.runs import run_length_encode
from gleanery.plans.scores.predictions import SEGMENT_KEYS, with_loss, with_prediction
from gleanery.session import materialize_parquet
from gleanery.sources.warehouse import Warehouse, log_metrics
from gleanery.streaming.sinks import (
    KeyedTable,
    process_available_batches,
    read_or_empty,
)

PACKET_SCHEMA = "clip_id bigint, sample_rate int, start bigint, samples array<float>"


def compute_levels_per_second(packets: DataFrame) -> DataFrame:
    """Compute the received sample count, peak and RMS level for each clip and second.

    ``start`` is the offset of a packet's first sample in the clip, and a packet may span several seconds.
    State holds only three aggregates per second, never the raw samples.
    """
    offset_sql = "greatest(sec * sample_rate - start, 0)"
    slice_sql = f"slice(samples, int({offset_sql} + 1), int((sec + 1) * sample_rate - start - {offset_sql}))"
    seconds_sql = (
        "sequence(start div sample_rate, (start + size(samples) - 1) div sample_rate)"
    )
    return (
        packets.filter("sample_rate > 0 AND size(samples) > 0")
        .selectExpr(
            "clip_id",
            "sample_rate",
            f"inline(transform({seconds_sql}, sec -> (int(sec), {slice_sql}))) AS (sec, piece)",
        )
        .groupBy("clip_id", "sec")
        .agg(
            F.expr("int(sum(size(piece))) AS filled"),
            F.expr(
                "double(max(greatest(abs(array_max(piece)), abs(array_min(piece))))) AS peak"
            ),
            F.expr(
                "sqrt(sum(aggregate(piece, 0D, (total, x) -> total + double(x) * x) / sample_rate)) AS rms"
            ),
        )
    )


def hourly_quality(scores: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Compute accuracy and log loss per clock hour over deduplicated, equally weighted segments.

    Deduplication keeps every segment key in state. Setting ``max_lateness``, such as ``"30 days"``,
    bounds that state with a watermark, at the cost of dropping rows that arrive later than that.
    """
    evaluated = with_loss(scores).selectExpr(
        *SEGMENT_KEYS, "played_at", "int(actual = predicted) AS hit", "loss"
    )
    if max_lateness:
        events = evaluated.selectExpr("*", "timestamp(played_at) AS event_time")
        deduplicated = events.withWatermark(
            "event_time", max_lateness
        ).dropDuplicatesWithinWatermark(SEGMENT_KEYS)
    else:
        deduplicated = evaluated.dropDuplicates(SEGMENT_KEYS)
    return deduplicated.groupBy(hour_start("played_at").alias("hour")).agg(
        F.expr("count(*) AS segments"),
        F.expr("avg(hit) AS accuracy"),
        F.expr("avg(loss) AS log_loss"),
    )


def record_tone_changes(
    scores: DataFrame, warehouse: Warehouse, name: str
) -> DataFrame:
    """Append a row to a table whenever a recording's predicted tone differs from its ``previous`` one.

    A state table holds each recording's last second and tone between batches. A per-key stateful function
    would need all of a recording's new segments in one task; ``run_length_encode`` does not.
    """
    segments = with_prediction(scores).select(*SEGMENT_KEYS, "played_at", "predicted")
    state_table = KeyedTable(warehouse, f"{name}_last_heard", ["recording_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_segments = all_segments = batch_df.distinct()
        if warehouse.exists(state_table.name):
            previous_state = materialize_parquet(state_table.current(among=batch_df))
            high_water_marks = previous_state.selectExpr(
                "recording_id", "sec AS heard_until"
            )
            joined = materialize_parquet(
                join_null_safe(new_segments, high_water_marks, ["recording_id"], "left")
            )
            log_metrics(
                name,
                batch=batch_id,
                skipped_seconds=joined.filter("sec <= heard_until").count(),
            )
            new_segments = joined.filter("sec <= heard_until IS NOT TRUE").drop(
                "heard_until"
            )
            all_segments = new_segments.unionByName(previous_state)
        runs = run_length_encode(
            all_segments, ["recording_id"], "sec", "predicted"
        ).select(*SEGMENT_KEYS, "previous")
        # Write the output before updating the state, so a retry of an unwritten batch sees its original state.
        warehouse.append(name, new_segments.join(runs, SEGMENT_KEYS), batch_id)
        state_table.upsert(keep_last(new_segments, ["recording_id"], ["sec"]), batch_id)

    process_available_batches(segments, warehouse, name, "append", process_batch)
    return read_or_empty(
        warehouse, name, segments.withColumn("previous", F.col("predicted"))
    )
