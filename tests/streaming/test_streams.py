"""Test that streaming jobs match full-table results across micro-batches, restarts and a replayed batch."""

import math
import random
from datetime import datetime
from pathlib import Path

import pytest

from gleanery.plans.vehicles.sql import PRICE_OUTCOMES
from gleanery.plans.web.jobs import load_auction_lots
from gleanery.session import SHUFFLE_PARTITIONS_KEY, setting
from gleanery.sources.tables import SCHEMAS
from gleanery.sources.warehouse import Warehouse
from gleanery.streaming import jobs, sql
from gleanery.streaming.sinks import KeyedTable, read_parquet_stream
from gleanery.streaming.sound import PACKET_SCHEMA
from gleanery.streaming.timelines import upsert_runs
from tests.sounds import make_edge_case_clips, load_valid_clips
from tests.support import (
    assert_matches_sql,
    assert_rows,
    assert_dataframes_equal,
    frame,
    index_by_key,
    get_physical_plan,
    read_table_rows,
    write_table,
)


@pytest.fixture
def feed(spark, tmp_path, out, monkeypatch):
    """Run a job over three batches, crashing after the second is written but before it is checkpointed."""

    def run(job, schema, batches, **options):
        input_dir = tmp_path / "arrivals"
        original_append = Warehouse.append

        def append_then_crash(*args):
            original_append(*args)
            raise OSError("crashed after storing the batch")

        write_table(input_dir, "first", batches[0], schema)
        job(spark, str(input_dir), out, **options)
        write_table(input_dir / "later", "second", batches[1], schema)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="crashed after storing"
        ):
            patch.setattr(Warehouse, "append", append_then_crash)
            job(spark, str(input_dir), out, **options)
        write_table(input_dir, "third", batches[2], schema)
        return job(spark, str(input_dir), out, **options)

    return run


def split_into_three_batches(rows):
    rows = random.Random(0).sample(rows, len(rows))
    return [rows[start::3] for start in range(3)]


def test_vehicle_prices(feed, data_dir):
    batches = split_into_three_batches(read_table_rows(data_dir, "vehicle_responses"))
    assert_matches_sql(
        feed(jobs.ingest_vehicle_prices, SCHEMAS["vehicle_responses"], batches),
        data_dir,
        PRICE_OUTCOMES,
    )


def test_auction_lots(spark, feed, small_dir):
    pages = read_table_rows(small_dir, "web_pages")
    earliest = datetime(2020, 1, 1)
    latest = datetime(2030, 1, 1)
    batches = [
        pages,
        *[
            [page | {"fetched_at": timestamp} for page in pages]
            for timestamp in (latest, earliest)
        ],
    ]
    lots_df = feed(jobs.accumulate_auction_lots, SCHEMAS["web_pages"], batches)
    assert_dataframes_equal(
        lots_df.drop("first_seen", "last_seen"), load_auction_lots(spark, small_dir)
    )
    assert_rows(
        lots_df.select("first_seen", "last_seen").distinct(), [(earliest, latest)]
    )


def test_latest_listings(feed, data_dir, out):
    batches = split_into_three_batches(
        read_table_rows(data_dir, "listing_snapshots") * 2
    )
    listings_df = feed(
        jobs.track_latest_listings, SCHEMAS["listing_snapshots"], batches
    )
    assert_matches_sql(listings_df, data_dir, sql.LATEST_LISTINGS)
    assert any(Path(out, "progress").rglob("*.changelog"))


def test_signal_windows(feed, tmp_path):
    packets, expected = [], []
    for clip_id, clip in load_valid_clips(
        write_table(tmp_path / "clips", "audio_clips", make_edge_case_clips())
    ).items():
        y, rate = clip["y"], clip["sample_rate"]
        packets += [
            (clip_id, rate, start, y[start : start + 300].tolist())
            for start in range(0, len(y), 300)
        ]
        for sec, window in enumerate(
            y[start : start + rate] for start in range(0, len(y), rate)
        ):
            expected.append(
                (
                    clip_id,
                    sec,
                    len(window),
                    abs(window).max(),
                    math.sqrt(window @ window / rate),
                )
            )
    assert_rows(
        feed(
            jobs.measure_signal_windows,
            PACKET_SCHEMA,
            split_into_three_batches(packets),
        ),
        expected,
    )


@pytest.mark.parametrize("max_lateness", [None, "400 days"])
def test_hourly_quality(feed, data_dir, max_lateness):
    batches = split_into_three_batches(read_table_rows(data_dir, "segment_scores") * 2)
    hourly_df = feed(
        jobs.monitor_classifier,
        SCHEMAS["segment_scores"],
        batches,
        max_lateness=max_lateness,
    )
    assert_matches_sql(hourly_df, data_dir, sql.HOURLY_QUALITY)


def test_tone_changes(feed, data_dir, reported):
    rows = sum(
        split_into_three_batches(read_table_rows(data_dir, "segment_scores") * 2), []
    )
    overlapping_ranges = [(0, 5), (3, 20), (19, math.inf)]
    batches = [
        [row for row in rows if low <= row["sec"] < high]
        for low, high in overlapping_ranges
    ]
    changes_df = feed(jobs.follow_tone_changes, SCHEMAS["segment_scores"], batches)
    assert_matches_sql(changes_df, data_dir, sql.TONE_CHANGE_EVENTS)
    assert reported("tone_changes")["skipped_seconds"] > 0


def test_tone_runs_handle_out_of_order_and_duplicate_rows(feed, data_dir, tmp_path):
    rows = read_table_rows(data_dir, "segment_scores")
    # Add a recording whose runs span several blocks.
    for i in range(-9, 99):
        rows.append(
            rows[0]
            | {
                "recording_id": -1,
                "sec": 97 * i,
                "logits": [0.5, i // 25 % 2, 0, 0, 0, 0, 0],
            }
        )
    runs_df = feed(
        jobs.track_tone_runs,
        SCHEMAS["segment_scores"],
        split_into_three_batches(rows * 2),
    )
    assert_matches_sql(
        runs_df,
        write_table(tmp_path / "all", "segment_scores", rows),
        sql.TONE_TIMELINES,
    )


def test_late_rows_start_extend_or_split_existing_runs(spark, tmp_path, out):
    def run_batch(name, labels):
        write_table(
            tmp_path / "in",
            name,
            [(None, *pair) for pair in labels.items()],
            "k int, place int, label string",
        )
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "in"), "k int, place int, label string"
        )
        return upsert_runs(
            stream_df, Warehouse(spark, out), "runs", ["k"], block_bits=3
        ).drop("k")

    first_df = run_batch("first", {2: "a", 12: "a", 30: "a", 33: "a", 35: "b", 37: "c"})
    assert_rows(
        first_df, [(2, 33, "a", None, 4), (35, 35, "b", "a", 1), (37, 37, "c", "b", 1)]
    )
    second_df = run_batch("second", {1: "a", 20: "x", 34: "b", 35: "b", 36: "y"})
    split_runs = [(1, 12, "a", None, 3), (20, 20, "x", "a", 1), (30, 33, "a", "x", 2)]
    assert_rows(
        second_df,
        [
            *split_runs,
            (34, 35, "b", "a", 2),
            (36, 36, "y", "b", 1),
            (37, 37, "c", "y", 1),
        ],
    )


def test_tone_windows_merged_with_late_rows_match_batch_result(
    spark, feed, data_dir, tmp_path, out
):
    rows = sorted(
        read_table_rows(data_dir, "segment_scores"), key=lambda row: row["played_at"]
    )
    early, middle, last = (
        rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)
    )
    batches = [
        [row for row in early if row["sec"] % 7],
        middle,
        last + [row for row in early if row["sec"] % 7 < 2],
    ]
    feed(jobs.pool_tone_windows, SCHEMAS["segment_scores"], batches)
    windows_df = jobs.pool_tone_windows(
        spark, str(tmp_path / "arrivals"), out, has_ended=True
    )
    assert_matches_sql(
        windows_df.drop("late_segments"), data_dir, sql.TEN_SECOND_WINDOWS
    )
    assert not windows_df.filter(
        "late_segments > 0 AND late_segments < segments"
    ).isEmpty()
    assert index_by_key(
        Warehouse(spark, out).read("tone_windows"), "recording_id", "window_start"
    )


def test_watermark_closes_windows_and_evicts_their_state(spark, tmp_path, out):
    def run_batch(name, minutes, **options):
        # These timestamps fall in the daylight saving time gap of the session time zone.
        rows = [
            (1, m, datetime(2024, 3, 10, 2, m), None, [float(m), 7.0, 0, 0, 0, 0, 0])
            for m in minutes
        ]
        write_table(tmp_path / "in", name, rows, SCHEMAS["segment_scores"])
        windows_df = jobs.pool_tone_windows(
            spark, str(tmp_path / "in"), out, "5 minutes", "10 minutes", **options
        )
        return windows_df.selectExpr(
            "string(window_start)",
            "segments",
            "mean_logits[0]",
            "predicted",
            "late_segments",
        )

    with setting(spark, "spark.sql.session.timeZone", "America/New_York"), setting(
        spark, SHUFFLE_PARTITIONS_KEY, 2
    ):
        assert_rows(
            run_batch("first", [0, 0, 1, 5, 15]),
            [("2024-03-10 02:00:00", 2, 0.5, "B", 0)],
        )
        assert (
            spark.read.format("statestore").load(f"{out}/progress/tone_windows").count()
            == 2
        )
        expected = [
            ("2024-03-10 02:00:00", 3, 1.0, "B", 1),
            ("2024-03-10 02:05:00", 2, 7.0, "A", 0),
        ]
        expected.append(("2024-03-10 02:15:00", 1, 15.0, "A", 0))
        assert_rows(run_batch("second", [1, 2, 2, 9], has_ended=True), expected)
    assert_rows(
        Warehouse(spark, out).read("tone_windows_late").select("sec"),
        [(1,), (2,), (2,)],
    )


def test_backlog_is_processed_in_bounded_batches(spark, small_dir, tmp_path, out):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    assert jobs.ingest_vehicle_prices(spark, str(input_dir), out).isEmpty()
    for index, batch in enumerate(
        split_into_three_batches(read_table_rows(small_dir, "vehicle_responses"))
    ):
        write_table(input_dir, f"part{index}", batch, SCHEMAS["vehicle_responses"])
    assert_matches_sql(
        jobs.ingest_vehicle_prices(spark, str(input_dir), out, batch_bytes=1),
        small_dir,
        PRICE_OUTCOMES,
    )
    assert len(list(Path(out, "price_answers").iterdir())) == 3


def test_compaction_keeps_latest_rows_and_ignores_replayed_batches(spark, out):
    table = KeyedTable(Warehouse(spark, out), "t", ["k"], compact_after=2)
    for batch_id, rows in [
        (0, [(1, "a"), (None, "a")]),
        (1, [(None, "b")]),
        (2, [(2, "c")]),
        (1, [(2, "replay")]),
    ]:
        table.upsert(frame(spark, rows, "k int, v string"), batch_id)
    assert_rows(table.current(), [(1, "a"), (None, "b"), (2, "c")])
    assert table.warehouse.read("t").count() == 3
    matched_df = table.current(among=frame(spark, [(None,), (7,)], "k int"))
    assert "In(_bucket" in get_physical_plan(matched_df)
    assert_rows(matched_df, [(None, "b")])
