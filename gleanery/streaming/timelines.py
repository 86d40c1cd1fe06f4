"""Streaming run-length encoding of label sequences whose rows may arrive out of order.

Each key's sequence is split into blocks, and each block has its own state: a bounded reorder buffer. This spreads a
long sequence across all partitions. When a block receives a new row, it re-emits its runs. Only its first and last
runs can continue into another block; these boundary runs are stored in a second table and merged for changed keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from gleanery.operators.relational import join_null_safe, keep_last
from gleanery.operators.runs import merge_boundary_runs
from gleanery.session import materialize_parquet
from gleanery.sources.warehouse import Warehouse
from gleanery.streaming.sinks import (
    KeyedTable,
    process_available_batches,
    read_or_empty,
)

_RUN_COLUMN_TYPES = {
    "first": "bigint",
    "last": "bigint",
    "label": "string",
    "previous": "string",
    "length": "bigint",
}


def upsert_runs(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    keys: Sequence[str],
    block_bits: int = 10,
) -> DataFrame:
    """Run-length encode a stream of ``(keys, place, label)``, upsert the runs into a table and return the current runs.

    Each run has its ``first`` and ``last`` position, its ``label``, the ``previous`` run's label and its ``length``
    in rows. ``place`` is an integer position and may have gaps; ``label`` is a string; neither may be null. Duplicate
    positions are ignored. Late rows are never dropped: each batch updates the runs that it starts, extends or splits.
    """
    block_runs = _compute_block_runs(stream, keys, block_bits)
    runs = KeyedTable(warehouse, name, [*keys, "first"], lookup=keys)
    boundaries = KeyedTable(warehouse, f"{name}_edges", [*keys, "block"], lookup=keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize_parquet(batch_df)
        boundary_agg = F.collect_list(F.struct(*_RUN_COLUMN_TYPES)).alias("ends")
        boundaries.upsert(
            updates.where("at_edge").groupBy(*keys, "block").agg(boundary_agg), batch_id
        )
        boundary_runs = boundaries.current(among=updates).select(
            *keys, F.inline("ends")
        )
        merged = merge_boundary_runs(
            boundary_runs,
            keys,
            "first",
            "label",
            F.max("last").alias("last"),
            F.lit(True).alias("at_edge"),
        )
        changes = (
            updates.where("NOT at_edge")
            .drop("block")
            .unionByName(merged)
            .withColumn("is_current", F.lit(True))
        )
        if warehouse.exists(name):
            existing_runs = runs.current(among=updates).where("is_current")
            existing_runs = existing_runs.withColumn(
                "block", F.shiftright("first", block_bits)
            )
            updated_blocks = updates.select(
                *keys, "block", F.lit(True).alias("is_touched")
            ).distinct()
            stale_runs = join_null_safe(
                existing_runs, updated_blocks, [*keys, "block"], "left"
            ).where("at_edge OR is_touched")
            changes = _diff_runs(
                changes, stale_runs.select(*changes.columns), runs.keys
            )
        runs.upsert(changes, batch_id)

    process_available_batches(block_runs, warehouse, name, "update", process_batch)
    current = (
        runs.current().where("is_current")
        if warehouse.exists(name)
        else read_or_empty(warehouse, name, block_runs)
    )
    return current.select(*keys, *_RUN_COLUMN_TYPES)


def _compute_block_runs(
    stream: DataFrame, keys: Sequence[str], block_bits: int
) -> DataFrame:
    """Emit all runs of each block that received a new position, flagging its first and last run with ``at_edge``."""
    df = stream.selectExpr(
        *keys, f"shiftright(bigint(place), {block_bits:d}) AS block", "place", "label"
    )
    run_schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in _RUN_COLUMN_TYPES.items())
    )
    output_schema = StructType([*df.select(*keys, "block").schema, *run_schema]).add(
        "at_edge", "boolean"
    )
    columns = pd.Index(output_schema.names)

    def update_block(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        labels = stored_labels = dict(zip(*state.get)) if state.exists else {}
        for pdf in batches:
            labels = dict(zip(pdf["place"].tolist(), pdf["label"])) | labels
        if len(labels) > len(stored_labels):
            state.update((list(labels), list(labels.values())))
            runs = []
            previous_label = None
            bounds = (min(labels), max(labels))
            for label, positions in (
                (label, list(group))
                for label, group in groupby(sorted(labels), labels.get)
            ):
                at_edge = positions[0] in bounds or positions[-1] in bounds
                runs.append(
                    (
                        *key,
                        positions[0],
                        positions[-1],
                        label,
                        previous_label,
                        len(positions),
                        at_edge,
                    )
                )
                previous_label = label
            # Use a single object array: inferring each column's dtype would take longer than computing the runs.
            yield pd.DataFrame(np.array(runs, object), columns=columns, dtype=object)

    blocks = df.groupBy(*keys, "block")
    state_schema = "places array<bigint>, labels array<string>"
    return blocks.applyInPandasWithState(
        update_block, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )


def _diff_runs(
    new_runs: DataFrame, stale_runs: DataFrame, run_keys: Sequence[str]
) -> DataFrame:
    """Return new or changed runs, plus tombstones (``is_current`` false) for stale runs with no replacement."""
    combined = new_runs.unionByName(stale_runs.withColumn("is_current", F.lit(False)))
    versions = combined.groupBy(*combined.drop("is_current").columns).agg(
        F.max("is_current").alias("is_current"), F.count("*").alias("copies")
    )
    return keep_last(
        versions.where("copies = 1").drop("copies"), run_keys, ["is_current"]
    )
