"""Incremental processing of a table in resumable batches."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from gleanery.session import broadcast_if_small, materialize
from gleanery.sources.warehouse import Warehouse


def filter_unprocessed(
    warehouse: Warehouse, table: str, df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``df`` whose integer ``key`` is not yet in ``table``.

    Only the key column is compared. If few keys remain, as is typical for a daily load, they are
    broadcast to avoid shuffling the wide rows.
    """
    if not warehouse.exists(table):
        return df
    new_keys = materialize(warehouse.missing(table, df.select(key), [key]))
    return df.join(broadcast_if_small(new_keys, new_keys.count()), key, "left_semi")


def iter_unprocessed_batches(
    warehouse: Warehouse, table: str, df: DataFrame, key: str, num_batches: int
) -> Iterator[DataFrame]:
    """Yield the unprocessed rows in at least one and at most ``num_batches`` key ranges of roughly equal size.

    Append each batch's results to the table before requesting the next. Together the ranges cover every
    key. The range filters are pushed down to the scan, so a table sorted by key is read only once overall.
    """
    pending = filter_unprocessed(warehouse, table, df, key)
    boundaries = []
    if num_batches > 1:
        quantiles = ", ".join(
            f"{index / num_batches}D" for index in range(1, num_batches)
        )
        boundaries = sorted(
            set(
                pending.selectExpr(
                    f"percentile_approx({key}, array({quantiles}))"
                ).first()[0]
                or []
            )
        )
    for lower, upper in zip([None, *boundaries], [*boundaries, None]):
        predicates = [
            f"{key} {op} {bound}"
            for op, bound in ((">", lower), ("<=", upper))
            if bound is not None
        ]
        yield pending.filter(" AND ".join(predicates) or "true")
