from collections import defaultdict

import numpy as np
import pytest

from gleanery.llm import jobs
from gleanery.llm.hamming import ItqEncoder, TableShard, plan_substrings
from gleanery.llm.neighbours import CodeIndex, nearest_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, frame, records, read_table_rows

SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(neighbours_df, vectors, query_ids, k):
    """Validate the scores and ranking, then return recall@k against a brute-force search."""
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(records(neighbours_df), key=lambda row: row["rank"]):
        rows_by_query[row["query_id"]].append(row)
    assert sorted(rows_by_query) == list(query_ids)
    for query_id, rows in rows_by_query.items():
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row["score"], row["vec_id"]))
        assert [row["score"] for row in rows] == pytest.approx(
            [scores[row["vec_id"]] for row in rows], abs=1e-9
        )
        hits += len(
            {row["vec_id"] for row in rows}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / k / len(rows_by_query)


@pytest.mark.parametrize("size", [4000, 10**10])
@pytest.mark.parametrize("radius", [0, 1, 4, 5, 12, 27, 63, 64])
def test_probing_returns_each_code_within_radius_exactly_once(radius, size):
    rng = np.random.default_rng(radius)
    flip_masks = (
        np.packbits(rng.random((4000, 64)) < rng.random((4000, 1)), axis=1)
        .view(np.uint64)
        .ravel()
    )
    codes, substrings, shards = (
        flip_masks ^ (centre := np.uint64(0x0123456789ABCDEF)),
        plan_substrings(radius, size),
        [],
    )
    for count, (shift, width, _) in enumerate(substrings, 1):
        prefixes = (
            codes >> shift + width - (prefix_bits := min(width, 2))
            & (1 << prefix_bits) - 1
        )
        for indices in (
            np.flatnonzero(prefixes == prefix) for prefix in np.unique(prefixes)
        ):
            shards.append(
                (indices, TableShard(codes[indices], substrings[:count], prefix_bits))
            )
    for query_code in (centre, codes[0]):
        matches = np.concatenate(
            [
                indices[shard.within_radius(query_code, radius)]
                for indices, shard in shards
            ]
        )
        assert (
            sorted(matches)
            == np.flatnonzero(np.bitwise_count(codes ^ query_code) <= radius).tolist()
        )


def test_shuffle_size_scales_roughly_linearly_on_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    replication_factors = []
    for size in (1000, 4000, 16_000):
        centres = rng.normal(size=(size // 25, 64))
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
        vectors = (
            centres.repeat(25, axis=0) + rng.normal(0, 0.004, (size, 64))
        ).astype(np.float32)
        vectors_df = frame(spark, enumerate(vectors.tolist()), SCHEMA)
        index, queries_df = CodeIndex.build(
            vectors_df, shard_values=6400
        ), vectors_df.filter("vec_id % 20 = 0")
        radius = index.radius_for(queries_df, 10, 0.96, probes=50)
        replication_factors.append(
            sum(routed_df.count() for routed_df in index.route(queries_df, radius))
            / size
        )
    assert replication_factors[-1] < 2 * replication_factors[0]
    assert (
        compute_recall(
            nearest_neighbours(index, queries_df, 10), vectors, range(0, size, 20), 10
        )
        >= 0.9
    )


def test_similar_vectors_have_small_hamming_distance():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(10, 100))[np.arange(500) % 10] + rng.normal(
        0, 0.2, (500, 100)
    )
    codes = ItqEncoder.fit(vectors, np.linalg.norm(vectors, axis=1).max()).item_codes(
        vectors
    )
    assert (
        2 * np.bitwise_count(codes[10:] ^ codes[:-10]).mean()
        < np.bitwise_count(codes[1:] ^ codes[:-1]).mean()
    )


def test_recall_on_sample_data(spark, large_dir):
    rows = sorted(
        read_table_rows(large_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            jobs.embedding_neighbours(spark, large_dir),
            vectors,
            range(0, len(rows), 20),
            20,
        )
        >= 0.9
    )


def test_recall_with_varying_norms_duplicates_and_many_shards(spark):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(0.5, 1, (1500, 12)) * rng.lognormal(0, 0.7, (1500, 1))
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = frame(spark, enumerate(vectors.tolist()), SCHEMA)
    neighbours_df = nearest_neighbours(
        CodeIndex.build(vectors_df, 300, shard_values=3000),
        vectors_df.filter("vec_id % 5 = 0"),
        10,
    )
    assert compute_recall(neighbours_df, vectors, range(0, 1500, 5), 10) >= 0.9


def test_handles_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (3, [2.0]),
        (4, [-1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        frame(spark, [*rows, *enumerate(invalid_vectors, 10)], SCHEMA),
        "code",
        "shard",
        "score",
    )
    neighbours_df = nearest_neighbours(
        CodeIndex.build(vectors_df), vectors_df.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert_rows(
        neighbours_df.drop("hamming"), [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    )


def test_empty_index_returns_no_neighbours(spark):
    empty_df = frame(spark, [], SCHEMA)
    assert nearest_neighbours(
        CodeIndex.build(empty_df), frame(spark, [(1, [1.0, 2.0])], SCHEMA)
    ).isEmpty()
