"""Run-length encoding of long label sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def run_length_encode(
    df: DataFrame, keys: Sequence[str], order: str, label: str, block_bits: int = 12
) -> DataFrame:
    """Return one row per run with its first ``order``, its ``label``, the ``previous`` label and its ``length``.

    ``order`` must be an integer that is unique per key, with gaps allowed; ``label`` must not be null. Runs are
    detected within blocks of ``2 ** block_bits`` positions. Only a block's first and last runs can cross a
    block boundary, so only those are shuffled by key and merged.
    """
    block_partition = f"PARTITION BY {', '.join(keys)}, _block"
    block_window = f"OVER ({block_partition} ORDER BY {order})"
    block_runs = (
        df.selectExpr(
            *keys, order, label, f"shiftright({order}, {block_bits}) AS _block"
        )
        .selectExpr(
            "*",
            f"lag({label}) {block_window} AS previous",
            f"row_number() {block_window} AS _place",
            f"count(*) OVER ({block_partition}) AS _rows",
        )
        .filter(f"previous IS DISTINCT FROM {label}")
        .selectExpr(
            *keys,
            order,
            label,
            "previous",
            f"coalesce(lead(_place) {block_window}, _rows + 1) - _place AS length",
            f"previous IS NULL OR lead(_place) {block_window} IS NULL AS _at_edge",
        )
    )
    merged_runs = merge_boundary_runs(block_runs.filter("_at_edge"), keys, order, label)
    return block_runs.filter("NOT _at_edge").drop("_at_edge").unionByName(merged_runs)


def merge_boundary_runs(
    boundary_runs: DataFrame,
    keys: Sequence[str],
    order: str,
    label: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Merge the blocks' first and last runs into complete runs. A block's first run must have a null ``previous``."""
    key_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    return (
        boundary_runs.withColumn(
            "previous", F.expr(f"coalesce(previous, lag({label}) {key_window})")
        )
        .withColumn(
            "_run", F.expr(f"count_if(previous IS DISTINCT FROM {label}) {key_window}")
        )
        .groupBy(*keys, "_run", label)
        .agg(
            F.expr(f"min({order}) AS {order}"),
            F.expr(f"min_by(previous, {order}) AS previous"),
            F.expr("sum(length) AS length"),
            *extra_aggs,
        )
        .drop("_run")
    )
