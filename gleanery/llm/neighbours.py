"""Approximate nearest neighbour search by inner product, using multi-index hashing of learned binary codes."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.llm.arrays import lengths_to_segment_ids, concat_ranges
from gleanery.llm.frames import bounded_sample, map_slices
from gleanery.llm.hamming import (
    CODE_BITS,
    ItqEncoder,
    Substring,
    TableShard,
    bit_flip_masks,
    plan_substrings,
)
from gleanery.session import (
    broadcast_if_small,
    get_shuffle_partitions,
    materialize_parquet,
)

# Number of vector components per index shard or query block (16 MB).
SHARD_VALUES = 1 << 21

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double, hamming int"
_PREFIX_KEY = ["table", "prefix"]
_CELL_KEY = [*_PREFIX_KEY, "shard", "block"]
_log = logging.getLogger("gleanery")


@dataclass(frozen=True)
class CodeIndex:
    """A materialized table of ``(vec_id, embedding, code)`` rows and the encoder that produced the codes."""

    items: DataFrame
    size: int
    dimensions: int
    coder: ItqEncoder
    shard_values: int = SHARD_VALUES

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        fit_rows: int = 10_000,
        shard_values: int = SHARD_VALUES,
    ) -> CodeIndex:
        """Index the output of ``clean_vectors``, fitting the ITQ rotation on a sample of at most ``fit_rows`` rows."""
        items = materialize_parquet(clean_vectors(vectors))
        norm = F.expr(
            "sqrt(aggregate(embedding, 0d, (total, x) -> total + double(x) * x))"
        )
        size, dimensions, max_norm = items.agg(
            F.count("*"), F.max(F.size("embedding")), F.max(norm)
        ).first()
        sample_table = (
            bounded_sample(items, "vec_id", fit_rows, seed=0)
            .toArrow()
            .sort_by("vec_id")
        )
        sample = (
            _to_matrix(sample_table["embedding"], dimensions)
            if size
            else np.ones((1, 1))
        )
        encoder = ItqEncoder.fit(sample, max_norm or 1.0)
        dimensions = sample.shape[1]
        return cls(
            materialize_parquet(_with_codes(items, encoder.item_codes, dimensions)),
            size,
            dimensions,
            encoder,
            shard_values,
        )

    def search(self, queries: DataFrame, k: int, radius: int) -> DataFrame:
        """Return the top ``k`` items within Hamming distance ``radius`` of each query."""
        encoder = self.coder
        dimensions = self.dimensions
        substrings = plan_substrings(radius, self.size)
        _, prefix_bits = self._layout(substrings)

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            results = [
                (
                    np.empty(0, np.int64),
                    np.empty(0, np.int64),
                    np.empty(0),
                    np.empty(0, np.int32),
                )
            ]
            if len(shard):
                ids = shard["vec_id"].to_numpy()
                codes = shard["code"].to_numpy().view(np.uint64)
                item_vectors = _to_matrix(shard["embedding"], dimensions)
                query_vectors = _to_matrix(block["embedding"], dimensions)
                table = TableShard(
                    codes, substrings[: shard["table"][0].as_py() + 1], prefix_bits
                )
                query_codes = block["code"].to_numpy().view(np.uint64)
                for query_id, query, code in zip(
                    block["vec_id"].to_numpy(), query_vectors, query_codes
                ):
                    rows = table.within_radius(code, radius)
                    rows, scores = _best(
                        rows[ids[rows] != query_id], item_vectors, ids, query, k
                    )
                    distances = np.bitwise_count(codes[rows] ^ code)
                    results.append(
                        (np.full(len(rows), query_id), ids[rows], scores, distances)
                    )
            return pa.table(
                list(map(np.concatenate, zip(*results))),
                ["query_id", "vec_id", "score", "hamming"],
            )

        items, probes = (df.groupBy(*_CELL_KEY) for df in self.route(queries, radius))
        rank = (
            F.row_number()
            .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
            .alias("rank")
        )
        ranked = (
            items.cogroup(probes)
            .applyInArrow(search_shard, _RESULT_SCHEMA)
            .withColumn("rank", rank)
        )
        return ranked.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score", "hamming"
        )

    def route(self, queries: DataFrame, radius: int) -> tuple[DataFrame, DataFrame]:
        """Return the items and queries, replicated and partitioned by the cell key that a search cogroups on.

        Each substring's hash table is partitioned by its leading bits. An item is routed to its own prefix in every
        table, and a query only to the prefixes it probes. Skewed prefixes are split into item shards and query
        blocks by ID hash, which bounds task size even when many vectors are similar.
        """
        substrings = plan_substrings(radius, self.size)
        shard_rows, prefix_bits = self._layout(substrings)

        def explode_prefixes(encoded: DataFrame) -> DataFrame:
            prefix_exprs = [
                f"shiftrightunsigned(code, {s.shift + s.width - prefix_bits}) & {2**prefix_bits - 1}"
                for s in substrings
            ]
            return encoded.selectExpr(
                "*", f"posexplode(array({', '.join(prefix_exprs)})) AS (table, prefix)"
            )

        def partition_by_cell(
            df: DataFrame, salt_col: str, replicate_col: str
        ) -> DataFrame:
            salted = df.join(
                broadcast_if_small(split_counts, len(substrings) << prefix_bits),
                _PREFIX_KEY,
            ).selectExpr(
                *df.columns,
                f"pmod(hash(vec_id), {salt_col}s) AS {salt_col}",
                f"explode(sequence(0, {replicate_col}s - 1)) AS {replicate_col}",
            )
            # An explicit partition count prevents AQE from coalescing by size; cells are small but compute-heavy.
            return salted.repartition(
                min(2 * num_cells, 4 * get_shuffle_partitions(df)), *_CELL_KEY
            )

        def count_splits(df: DataFrame, output_col: str, rows: int) -> DataFrame:
            return df.groupBy(*_PREFIX_KEY).agg(
                F.ceil(F.count("*") / rows).cast("int").alias(output_col)
            )

        masks_json = json.dumps(
            [
                bit_flip_masks(prefix_bits, substring.reach).tolist()
                for substring in substrings
            ]
        )
        flip_mask = F.explode(
            F.from_json(F.lit(masks_json), "array<array<bigint>>")[F.col("table")]
        )
        query_prefixes = explode_prefixes(
            materialize_parquet(
                _with_codes(queries, self.coder.query_codes, self.dimensions)
            )
        )
        probes = query_prefixes.withColumn("flip", flip_mask).withColumn(
            "prefix", F.expr("prefix ^ flip")
        )
        items = explode_prefixes(self.items)
        block_rows = max(self.shard_values // self.dimensions, 1)
        split_counts = materialize_parquet(
            count_splits(items, "shards", shard_rows).join(
                count_splits(probes, "blocks", block_rows), _PREFIX_KEY
            )
        )
        num_cells = (
            split_counts.selectExpr("sum(bigint(shards) * blocks)").first()[0] or 1
        )
        return partition_by_cell(items, "shard", "block"), partition_by_cell(
            probes, "block", "shard"
        )

    def radius_for(
        self, queries: DataFrame, k: int, recall: float, probes: int = 200
    ) -> int:
        """Return the smallest Hamming radius that achieves ``recall`` on a sample of at most ``probes`` queries."""
        exact_neighbours = self.search(
            bounded_sample(queries, "vec_id", probes, seed=0), k, CODE_BITS
        )
        distances = exact_neighbours.select("hamming").toArrow()["hamming"].to_numpy()
        if not len(distances):
            return CODE_BITS
        radius = int(np.quantile(distances, recall, method="higher"))
        _log.info(
            "neighbours %s",
            json.dumps(
                {"radius": radius, "sample_recall": (distances <= radius).mean()}
            ),
        )
        return radius

    def _layout(self, substrings: Sequence[Substring]) -> tuple[int, int]:
        """Return the maximum rows per shard, capped to use all cores, and the prefix bits for a prefix to fit a shard."""
        rows_per_core = math.ceil(
            self.size
            * len(substrings)
            / self.items.sparkSession.sparkContext.defaultParallelism
        )
        shard_rows = max(min(self.shard_values // self.dimensions, rows_per_core), 1)
        return shard_rows, min(
            substrings[-1].width, (self.size // shard_rows).bit_length()
        )


def nearest_neighbours(
    index: CodeIndex, queries: DataFrame, k: int = 20, recall: float = 0.96
) -> DataFrame:
    """Return the top ``k`` neighbours of each valid query as ``query_id, rank, vec_id, score, hamming``.

    Queries are first passed through ``clean_vectors``. Candidates are all items whose code is within a Hamming radius
    of the query's code, excluding the item with the same ID. The radius is tuned so that a sample of queries achieves
    ``recall`` against brute-force search. Queries with fewer than ``k`` candidates are retried with no radius limit.
    ``score`` is the double-precision inner product of the original vectors. ``rank`` starts at 1, with ties broken
    by the smaller ``vec_id``.
    """
    valid_queries = materialize_parquet(clean_vectors(queries))
    results = materialize_parquet(
        index.search(valid_queries, k, index.radius_for(valid_queries, k, recall))
    )
    retry_queries = materialize_parquet(
        valid_queries.join(
            results.filter(F.col("rank") == k).selectExpr("query_id AS vec_id"),
            "vec_id",
            "left_anti",
        )
    )
    if retry_queries.isEmpty():
        return results
    complete_results = results.join(
        retry_queries.selectExpr("vec_id AS query_id"), "query_id", "left_anti"
    )
    return complete_results.unionByName(index.search(retry_queries, k, CODE_BITS))


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by ``vec_id``, keeping the lexicographically smallest ``embedding``.

    A valid vector has a non-null ID and is finite, non-zero and free of nulls. Vectors may differ in length; missing
    components are treated as zeros.
    """
    is_valid = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"""
    return (
        vectors.select("vec_id", "embedding")
        .filter(is_valid)
        .groupBy("vec_id")
        .agg(F.expr("min(embedding) embedding"))
    )


def _with_codes(
    vectors: DataFrame, encode: Callable[[np.ndarray], np.ndarray], dimensions: int
) -> DataFrame:
    def encode_batch(embeddings: pa.Array) -> pa.Array:
        return pa.array(encode(_to_matrix(embeddings, dimensions)).view(np.int64))

    return vectors.withColumn(
        "code", map_slices(F.col("embedding"), encode_batch, "bigint")
    )


def _best(
    rows: np.ndarray,
    item_vectors: np.ndarray,
    ids: np.ndarray,
    query: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    # Unlike matmul, einsum sums every row in the same order, so identical vectors get exactly equal scores.
    scores = np.einsum("ij,j->i", item_vectors.take(rows, axis=0), query)
    if len(rows) > k:
        top_k_mask = scores >= np.partition(scores, -k)[-k]
        rows = rows[top_k_mask]
        scores = scores[top_k_mask]
    order = np.lexsort((ids[rows], -scores))[:k]
    return rows[order], scores[order]


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    embeddings = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), max(dimensions, lengths.max(initial=0))))
    matrix[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dimensions]
