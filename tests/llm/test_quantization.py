import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gleanery.llm.cover_tree import SHRINK, CoverTree
from gleanery.llm.jobs import vector_codes
from gleanery.llm.quantization import Codebooks, QuantizationGrid, compress_vectors
from gleanery.sources.warehouse import Warehouse
from tests.llm.corpus import (
    embeddings,
    preserves_conflicting_columns,
    make_invalid_vectors,
    with_conflicting_columns,
)
from tests.support import assert_rows, index_by_key, read_table_rows, write_table


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_lloyd(points, num_centroids, iterations):
    """Run brute-force k-means and return the codebook and each point's centroid index and squared error."""
    codebook = points[:num_centroids].copy()
    for _ in range(iterations):
        assignments = squared_distances(points, codebook).argmin(axis=1)
        for cluster in set(assignments):
            codebook[cluster] = (
                points[assignments == cluster].sum(axis=0)
                // (assignments == cluster).sum()
            )
    return (
        codebook,
        squared_distances(points, codebook).argmin(axis=1),
        squared_distances(points, codebook).min(axis=1),
    )


def expected_codes(source_rows):
    valid_rows = [
        row
        for row in source_rows
        if row["embedding"] and np.isfinite(np.array(row["embedding"], float)).all()
    ]
    valid_rows.sort(key=lambda row: row["vec_id"])
    quantized = np.floor(
        4096 * np.array([row["embedding"] for row in valid_rows])
    ).astype(np.int64)
    codebooks, assignments, errors = map(
        np.array,
        zip(
            *(
                reference_lloyd(subvectors, 16, 6)
                for subvectors in np.split(quantized, 8, axis=1)
            )
        ),
    )
    digest = hashlib.sha256(",".join(map(str, codebooks.flat)).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(valid_rows, errors.sum(axis=0).tolist()):
        error_by_label[row["label"]] += error
    return [
        (
            row["vec_id"],
            bytes(code.tolist()).hex(),
            int(error),
            error_by_label[row["label"]],
            digest,
        )
        for row, code, error in zip(valid_rows, assignments.T, errors.sum(axis=0))
    ]


@settings(max_examples=150, database=None, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 400),
    st.integers(1, 5),
    st.sampled_from([1, 3, 50, 10**8]),
)
def test_cover_tree_assignments_match_brute_force(seed, count, dimensions, spread):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-spread, spread, (size, dimensions), endpoint=True)
        for size in (count, 9)
    )
    tree = CoverTree.from_bytes(CoverTree.build(points).to_bytes())
    sq_distances, (assignments, errors) = squared_distances(
        points, centroids
    ), tree.nearest(centroids)
    assert (assignments == sq_distances.argmin(axis=1)).all() and (
        errors == sq_distances.min(axis=1)
    ).all()
    expected_totals = [
        [*points[assignments == cluster].sum(axis=0), (assignments == cluster).sum()]
        for cluster in range(9)
    ]
    assert tree.totals(centroids).tolist() == expected_totals


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(np.random.default_rng(0).integers(-500, 500, (2000, 3)))
    first_children = 1 + np.cumsum(tree.children) - tree.children
    for node, (start, size) in enumerate(zip(tree.starts, tree.sizes)):
        members = tree.points[start : start + size]
        assert np.linalg.norm(members - members[0], axis=1).max() == pytest.approx(
            tree.radii[node]
        )
        assert (members.sum(axis=0) == tree.sums[node]).all()
        if len(children := first_children[node] + np.arange(tree.children[node])):
            centres = tree.points[tree.starts[children]]
            max_child_radius = tree.radii[node] / SHRINK
            assert (
                tree.starts[children[0]] == start and tree.sizes[children].sum() == size
            )
            assert tree.radii[children].max() <= max_child_radius
            assert (
                squared_distances(centres, centres) <= max_child_radius**2
            ).sum() == len(children)


def test_clustered_points_are_assigned_by_whole_subtrees():
    rng = np.random.default_rng(1)
    centres = rng.integers(-5000, 5000, (16, 8))
    assignment = CoverTree.build(
        np.repeat(centres, 500, axis=0) + rng.integers(-40, 40, (8000, 8))
    ).assign(centres)
    assert len(assignment.places) == 0 and len(assignment.nodes) < 80


def test_job_matches_reference_lloyd(spark, large_dir):
    assert_rows(
        vector_codes(spark, large_dir),
        expected_codes(read_table_rows(large_dir, "embeddings")),
    )


@pytest.mark.parametrize("count", [5, 90])
def test_job_handles_ties_duplicates_null_labels_and_invalid_vectors(
    spark, tmp_path, count
):
    coarse_vectors = (
        np.random.default_rng(2).integers(-2, 2, (count, 16)) / 4096
    ).tolist()
    vectors = [
        *make_invalid_vectors(16)[:-1],
        coarse_vectors[0],
        *coarse_vectors,
        *coarse_vectors[:3],
    ]
    input_dir = write_table(
        tmp_path,
        "embeddings",
        [(i, vector, i % 3 or None) for i, vector in enumerate(vectors)][::-1],
    )
    assert_rows(
        vector_codes(spark, input_dir),
        expected_codes(read_table_rows(input_dir, "embeddings")),
    )


def test_encode_decode_round_trip_across_partitions(spark):
    rng = np.random.default_rng(3)
    points = np.tile(rng.standard_normal((4, 5)), (50, 1)) + rng.uniform(
        -0.01, 0.01, (200, 5)
    )
    vectors_df = embeddings(spark, [*points, *make_invalid_vectors(5)], partitions=7)
    encoded_df, codebooks = compress_vectors(
        with_conflicting_columns(vectors_df, "code", "error", "others"), 2, 4, 2
    )
    rows = index_by_key(
        encoded_df.withColumn("decoded", codebooks.decode(F.col("code"))), "vec_id"
    )
    assert np.abs([rows[i]["decoded"] for i in range(len(rows))] - points).max() < 0.02
    assert preserves_conflicting_columns(rows.values()) and rows[0]["others"] == "mine"
    first_subvectors = np.floor(4096 * points[:, :3]).astype(np.int64)
    assert (codebooks.entries[0] == reference_lloyd(first_subvectors, 4, 2)[0]).all()


def test_extreme_values_are_clamped_to_grid_range(spark):
    encoded_df, _ = compress_vectors(
        embeddings(spark, [[3e38] * 8, [-3e38] * 8]), entries=1, iterations=0
    )
    rows = index_by_key(encoded_df, "vec_id")
    assert rows[0]["error"] == 0 and rows[1]["error"] > 1 << 62


@pytest.mark.parametrize("rows", [[], [(1, None, 0)]], ids=["empty", "unusable"])
def test_input_without_valid_vectors_returns_no_rows(spark, tmp_path, rows):
    assert vector_codes(spark, write_table(tmp_path, "embeddings", rows)).isEmpty()


def test_encoding_new_vectors_with_saved_codebooks_matches_brute_force(
    spark, tmp_path, out
):
    quantized = np.random.default_rng(4).integers(-6, 6, (150, 4))
    vectors = (quantized / 4096).tolist()
    input_dir = write_table(
        tmp_path,
        "embeddings",
        [(i, vector, None) for i, vector in enumerate(vectors[:40])],
    )
    vector_codes(spark, input_dir, parts=2, entries=5, iterations=1, model_dir=out)
    new_df = with_conflicting_columns(
        embeddings(spark, [*vectors, *make_invalid_vectors(4)]), "code", "error"
    )
    rows = index_by_key(
        Codebooks.load(Warehouse(spark, out), "codebooks").encode(new_df), "vec_id"
    )
    sq_distances = np.stack(
        [
            squared_distances(subvectors, reference_lloyd(subvectors[:40], 5, 1)[0])
            for subvectors in np.hsplit(quantized, 2)
        ],
        1,
    )
    expected = {
        i: (distances.argmin(axis=1).tolist(), distances.min(axis=1).sum())
        for i, distances in enumerate(sq_distances)
    }
    assert {i: (list(row["code"]), row["error"]) for i, row in rows.items()} == expected
    assert preserves_conflicting_columns(rows.values())


def test_saved_empty_codebooks_encode_no_rows(spark, out):
    Codebooks(QuantizationGrid(0, 8, 4096), np.empty((8, 0, 0), np.int64)).save(
        Warehouse(spark, out), "empty"
    )
    assert (
        Codebooks.load(Warehouse(spark, out), "empty")
        .encode(embeddings(spark, [[], [1.0] * 8], 1))
        .isEmpty()
    )
