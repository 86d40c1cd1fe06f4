"""Vector means over tumbling event-time windows, with bounded state and no loss of late data.

Spark's watermark closes windows and drops rows that arrive for them afterwards. To recover those rows, each batch
also includes the raw input, and rows the watermark may have dropped go to a side table that is merged on read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.dates import ntz_to_instant_sql, instant_to_ntz_sql
from gleanery.operators.relational import concat_tables, join_null_safe
from gleanery.session import run_concurrently, resolve_hadoop_path, materialize_parquet
from gleanery.sources.warehouse import Warehouse
from gleanery.streaming.sinks import (
    read_parquet_stream,
    process_available_batches,
    read_or_empty,
)

# Event time of the end-of-input marker, in epoch seconds: far beyond the year 9999.
_MAX_EVENT_TIME = 10**12


@dataclass(frozen=True)
class TumblingWindows:
    """Epoch-aligned windows of a fixed ``duration`` that close when event time is ``lateness`` past their end.

    Input rows have the ``keys``, an ``identity`` column that is unique within a key, a timezone-naive ``time`` and a
    ``vector`` of ``width`` numbers. Rows are deduplicated, and those with a null time are ignored. Output is appended
    to three tables: ``<name>`` gets each window once, when it closes; ``<name>_members`` gets the row IDs counted in
    each window; and ``<name>_late`` gets late rows. The state store holds only the rows of open windows.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    identity: str
    width: int
    duration: str
    lateness: str

    def follow(self, stream: DataFrame, has_ended: bool = False) -> DataFrame:
        """Process new input and return closed windows merged with late rows: ``window_start, count, means, late_count``.

        Setting ``has_ended`` closes all windows, and any subsequent input is treated as late.
        """
        spark = self.warehouse.spark
        marker_dir = f"{self.warehouse.root}/progress/{self.name}_end"
        file_system, marker_path = resolve_hadoop_path(spark, marker_dir)
        file_system.mkdirs(marker_path)
        rows = self._closed_and_arrived(
            stream, read_parquet_stream(spark, marker_dir, "id bigint")
        )
        process_available_batches(
            rows, self.warehouse, self.name, "append", self._store
        )
        if has_ended:
            spark.range(1, numPartitions=1).write.parquet(marker_dir, mode="append")
            process_available_batches(
                rows, self.warehouse, self.name, "append", self._store
            )
        return self._merged(
            read_or_empty(
                self.warehouse,
                f"{self.name}_late",
                rows.select(*self._member, "vector"),
            )
        )

    @property
    def _member(self) -> list[str]:
        return [*self.keys, "window_start", self.identity]

    def _closed_and_arrived(
        self, stream: DataFrame, end_markers: DataFrame
    ) -> DataFrame:
        """Emit each row on arrival with its ``event_time``, and again with a null one when its window closes."""
        rows = stream.filter("time IS NOT NULL")
        events = concat_tables(
            rows.selectExpr(
                *self.keys,
                self.identity,
                "vector",
                f"{ntz_to_instant_sql('time')} AS event_time",
            ),
            end_markers.selectExpr(
                f"timestamp_seconds({_MAX_EVENT_TIME}) AS event_time"
            ),
        )
        window = F.window("event_time", self.duration).alias("window")
        # Including the row ID in the grouping key deduplicates rows and spreads a skewed window across all partitions.
        grouped = events.withWatermark("event_time", self.lateness).groupBy(
            window, *self.keys, self.identity
        )
        combined = concat_tables(
            grouped.agg(F.max("vector").alias("vector")), events.select("*", window)
        )
        window_bounds = [
            f"{instant_to_ntz_sql(f'window.{bound}')} AS window_{bound}"
            for bound in ("start", "end")
        ]
        return combined.selectExpr("* EXCEPT (window)", *window_bounds)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        rows = materialize_parquet(batch_df)
        warehouse = self.warehouse
        late_table = f"{self.name}_late"
        closed = rows.filter("event_time IS NULL")
        arrived = rows.filter(f"unix_seconds(event_time) < {_MAX_EVENT_TIME}")
        prev_max_time = (
            warehouse.note(late_table)["reached"] if warehouse.exists(late_table) else 0
        )
        # The watermark starts at the epoch and never exceeds the max event time of earlier batches minus the lateness.
        expired_sql = f"window_end + INTERVAL '{self.lateness}' <= {instant_to_ntz_sql(f'timestamp_micros({prev_max_time})')}"
        late_candidates = arrived.filter(
            f"{expired_sql} OR window_end <= TIMESTAMP_NTZ'1970-01-01'"
        )
        members = closed.select(*self._member)
        late_rows = join_null_safe(
            late_candidates.select(*self._member, "vector"),
            members,
            self._member,
            "left_anti",
        )
        batch_max_time = rows.agg(F.max(F.unix_micros("event_time"))).first()[0] or 0
        metadata = {
            "schema": late_rows.schema.jsonValue(),
            "reached": max(prev_max_time, batch_max_time),
        }
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.append,
                self.name,
                self._add_up(_to_partial_aggregates(closed)),
                batch_id,
            ),
            partial(warehouse.append, f"{self.name}_members", members, batch_id),
            partial(
                warehouse.publish,
                late_table,
                late_rows.write.parquet,
                True,
                batch_id,
                metadata,
            ),
        )

    def _merged(self, late_rows: DataFrame) -> DataFrame:
        members = read_or_empty(
            self.warehouse, f"{self.name}_members", late_rows.select(*self._member)
        )
        deduplicated = late_rows.groupBy(*self._member).agg(
            F.max("vector").alias("vector")
        )
        late_partials = _to_partial_aggregates(
            join_null_safe(deduplicated, members, self._member, "left_anti")
        )
        windows = read_or_empty(self.warehouse, self.name, self._add_up(late_partials))
        partials = concat_tables(
            windows, late_partials.withColumn("is_late", F.lit(True))
        )
        return self._add_up(partials, F.count("is_late").alias("late_count")).drop(
            "sums"
        )

    def _add_up(self, partials: DataFrame, *extra_aggs: Column) -> DataFrame:
        sums = F.array(*[F.sum(F.col("sums")[i]) for i in range(self.width)]).alias(
            "sums"
        )
        totals = partials.groupBy(*self.keys, "window_start").agg(
            F.sum("count").alias("count"), sums, *extra_aggs
        )
        return totals.withColumn(
            "means", F.expr("transform(sums, total -> total / count)")
        )


def _to_partial_aggregates(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", "1L AS count", "cast(vector as array<double>) AS sums")
