"""Exactly-once streaming sinks for warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.relational import join_null_safe, keep_last
from gleanery.session import (
    SHUFFLE_PARTITIONS_KEY,
    setting,
    get_shuffle_partitions,
    temporary_steps,
)
from gleanery.sources.tables import create_lookup_table
from gleanery.sources.warehouse import Warehouse

# Maximum input size per micro-batch, unless a single file is larger.
MAX_BATCH_BYTES = 64 << 30
# State is unbounded without a watermark, so keep it on disk and checkpoint only each batch's changelog.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
NUM_KEY_BUCKETS = 4096


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, oldest first."""
    options = {"recursiveFileLookup": "true", "maxBytesPerTrigger": batch_bytes}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    output_mode: str,
    batch_fn: Callable[[DataFrame, int], object],
) -> None:
    """Call ``batch_fn`` on each available micro-batch. One batch may be replayed after a failure."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps(warehouse.spark):
            batch_fn(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_with_cleanup)
        .trigger(availableNow=True)
    )
    # The partition count is fixed when a stream first starts, and every partition commits state in every batch.
    settings = STATE_STORE_CONFIG | {
        SHUFFLE_PARTITIONS_KEY: get_shuffle_partitions(stream)
    }
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(
                setting(
                    warehouse.spark, key, warehouse.spark.conf.get(key, None) or value
                )
            )
        query = writer.start(checkpointLocation=f"{warehouse.root}/progress/{name}")
    query.awaitTermination()


def append_stream(stream: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Append a stateless stream to a table and return the table. Replayed batches are skipped."""
    process_available_batches(
        stream, warehouse, name, "append", partial(warehouse.append, name)
    )
    return read_or_empty(warehouse, name, stream)


def read_or_empty(warehouse: Warehouse, name: str, template_df: DataFrame) -> DataFrame:
    """Read a table, or return an empty DataFrame with the schema of ``template_df`` if it does not exist yet."""
    return (
        warehouse.read(name)
        if warehouse.exists(name)
        else _create_empty_df(warehouse, template_df)
    )


class KeyedTable:
    """A merge-on-read warehouse table with one current row per key.

    An upsert writes only the changed rows, so its cost is independent of table size. Reads select the latest
    row per key, and the table is compacted every ``compact_after`` upserts to drop superseded rows.
    Files are sorted by a hash bucket of the key, or of its ``lookup`` columns, so lookups can prune other buckets.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        compact_after: int = 32,
        lookup: Sequence[str] = (),
    ):
        self.warehouse = warehouse
        self.name = name
        self.keys = keys
        self.compact_after = compact_after
        self._lookup = lookup or keys
        self._bucket = F.pmod(F.hash(*self._lookup), F.lit(NUM_KEY_BUCKETS))

    def current(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally only for keys whose lookup columns match a row in ``among``."""
        df = self.warehouse.read(self.name)
        if among is not None:
            buckets = [
                bucket for (bucket,) in among.select(self._bucket).distinct().collect()
            ]
            df = df.filter(f"_bucket IN ({', '.join(map(str, buckets or [-1]))})")
            df = join_null_safe(
                df, among.select(*self._lookup).distinct(), self._lookup, "left_semi"
            )
        return keep_last(df.drop("_bucket"), self.keys, ["_batch"]).drop("_batch")

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert a batch's changed rows, which must be unique per key. Replayed batches are skipped."""
        if self.warehouse.has_batch(self.name, batch_id):
            _force_state_commit(updates)
            return
        bucketed_df = updates.withColumns(
            {"_batch": F.lit(batch_id).cast("bigint"), "_bucket": self._bucket}
        )
        table_df = self.warehouse.append(
            self.name, bucketed_df.sortWithinPartitions("_bucket"), batch_id
        )
        if len(self.warehouse.folders(self.name)) > self.compact_after:
            self.warehouse.write(
                self.name,
                keep_last(table_df, self.keys, ["_batch"]),
                cluster_by=["_bucket"],
            )

    def follow(self, agg_stream: DataFrame) -> DataFrame:
        """Upsert the updates from a streaming aggregation on this table's keys and return the current rows."""
        process_available_batches(
            agg_stream, self.warehouse, self.name, "update", self.upsert
        )
        return (
            self.current()
            if self.warehouse.exists(self.name)
            else _create_empty_df(self.warehouse, agg_stream)
        )


def _force_state_commit(batch_df: DataFrame) -> None:
    """Write a batch to the noop sink, since stateful operators commit state only when the batch is evaluated."""
    batch_df.write.format("noop").mode("append").save()


def _create_empty_df(warehouse: Warehouse, template_df: DataFrame) -> DataFrame:
    return create_lookup_table(warehouse.spark, [], template_df.schema.toDDL())
