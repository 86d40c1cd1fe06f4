"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.relational import join_null_safe
from gleanery.session import materialize_parquet, materialize_with_cleanup

# Maximum number of edges a task holds in memory at a time (16 MB of IDs).
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(vertex, component)`` for bigint edges ``(src, dst)``, using the minimum vertex ID as the component ID.

    Each task first contracts its own edges into stars, leaving about one link per vertex per task. The
    stars are then merged with large-star and small-star joins (Kiveris et al., 2014). These converge in a
    logarithmic number of iterations even on long chains, and never collect a high-degree vertex's neighbours.
    Once at most ``edges_per_task`` links remain, a final single-partition merge replaces the remaining iterations.

    Vertices whose only edge is a self-loop are omitted.
    """

    def merge_stars() -> DataFrame:
        links = materialize_parquet(
            _contract_local_components(edges.select("src", "dst"), edges_per_task)
        )
        while links.count() > edges_per_task:
            if _has_converged(links):
                return links
            # Sort so a retried task produces the same chunks, since other tasks may have read its earlier output.
            updated_links = _small_star(_large_star(links)).sortWithinPartitions(
                "vertex", "parent"
            )
            links = materialize_parquet(
                _contract_local_components(updated_links, edges_per_task).distinct()
            )
        return _contract_local_components(links.coalesce(1), edges_per_task)

    return _stars_to_components(
        materialize_with_cleanup(edges.sparkSession, merge_stars)
    )


def find_min_reachable(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum vertex reachable from each of ``0 .. num_vertices - 1`` over edges ``src[i] - dst[i]``."""
    root = np.arange(num_vertices)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root


def _contract_local_components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Replace each chunk of edges with links from its vertices to their minimum reachable vertex in that chunk."""

    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        vertices, indices = np.unique(endpoints, return_inverse=True)
        parents = vertices[find_min_reachable(len(vertices), *np.split(indices, 2))]
        has_parent = parents != vertices
        return pa.record_batch(
            {"vertex": vertices[has_parent], "parent": parents[has_parent]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, row_count = [], 0
        for batch in batches:
            chunk.append(batch)
            row_count += batch.num_rows
            if row_count >= edges_per_task:
                yield build_stars(chunk)
                chunk, row_count = [], 0
        if row_count:
            yield build_stars(chunk)

    return edges.mapInArrow(contract_partition, "vertex bigint, parent bigint")


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("vertex").agg(F.expr("min(parent) AS least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link to its parent's minimum parent."""
    grandparents = _get_min_parents(links).withColumnRenamed("vertex", "parent")
    joined = join_null_safe(links, grandparents, ["parent"], "left")
    return joined.selectExpr("vertex", "coalesce(least, parent) AS parent").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each vertex's minimum parent, and link its other parents to that minimum."""
    joined = join_null_safe(links, _get_min_parents(links), ["vertex"])
    return joined.selectExpr(
        "if(parent = least, vertex, parent) AS vertex", "least AS parent"
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether the links form disjoint stars, i.e. no vertex with a parent appears in another link."""
    endpoints = links.selectExpr(
        "stack(2, vertex, true, parent, false) AS (id, has_parent)"
    )
    vertex_status = endpoints.groupBy("id").agg(
        F.expr("bool_or(has_parent) AND count(*) > 1 AS unsettled")
    )
    return vertex_status.filter("unsettled").isEmpty()


def _stars_to_components(stars: DataFrame) -> DataFrame:
    return stars.selectExpr(
        "explode(array(vertex, parent)) AS vertex", "parent AS component"
    ).distinct()
