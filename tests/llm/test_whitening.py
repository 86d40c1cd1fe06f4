import math

import numpy as np
import pytest

from gleanery.llm.jobs import whitened_components
from gleanery.llm.subspace import leading_eigenpairs
from gleanery.llm.whitening import WhiteningModel
from gleanery.sources.warehouse import Warehouse
from tests.llm.corpus import (
    embeddings,
    preserves_conflicting_columns,
    make_invalid_vectors,
    with_conflicting_columns,
)
from tests.support import index_by_key, records, read_table_rows, write_table

SPECTRA = {
    "nearly flat": np.linspace(1.1, 1, 64),
    "decaying": 1 / np.arange(1.0, 301),
    "one dominant": np.append(1e8, np.linspace(2, 1, 99)),
    "tied at the cut": np.repeat([3.0, 2.0, 1.0], [10, 12, 40]),
    "all equal": np.ones(50),
    "low rank": np.append([3.0, 2.0, 1.0], np.zeros(61)),
    "zero": np.zeros(40),
    "fewer than wanted": np.array([2.0, 1.0]),
}


def make_matrix_with_spectrum(eigenvalues):
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues), len(eigenvalues)))
    ).Q
    return rotation * eigenvalues @ rotation.T


@pytest.mark.parametrize("values", SPECTRA.values(), ids=SPECTRA)
def test_filtered_subspace_iteration_finds_leading_eigenpairs(values):
    covariance = make_matrix_with_spectrum(values)
    eigenpairs = leading_eigenpairs(covariance.dot, len(values), 16, max_passes=120)
    assert eigenpairs.values == pytest.approx(values[:16], abs=1e-13 * values[0])
    assert (
        np.abs(
            covariance @ eigenpairs.vectors - eigenpairs.vectors * eigenpairs.values
        ).max()
        <= 1e-13 * values[0]
    )
    assert eigenpairs.vectors.T @ eigenpairs.vectors == pytest.approx(
        np.eye(len(eigenpairs.values)), abs=1e-13
    )


def test_solver_never_materializes_full_covariance():
    covariance = make_matrix_with_spectrum(SPECTRA["decaying"])
    basis_widths = []
    leading_eigenpairs(
        lambda basis: basis_widths.append(basis.shape[1]) or covariance @ basis,
        300,
        16,
        max_passes=120,
    )
    assert max(basis_widths) == 16 + 8 + 1


def test_raises_when_solver_does_not_converge():
    with pytest.raises(RuntimeError, match="not certified"):
        leading_eigenpairs(
            make_matrix_with_spectrum(SPECTRA["nearly flat"]).dot, 64, 16, max_passes=3
        )


def assert_whitened(rows, source_rows, num_components):
    """Assert that ``rows`` match a reference computed with dense eigendecomposition and exact integer arithmetic."""
    valid_rows = [
        row
        for row in source_rows
        if row["embedding"] and np.isfinite(np.array(row["embedding"], float)).all()
    ]
    quantized = np.array(
        [
            [math.floor(64 * x) + 1_000_000 for x in row["embedding"]]
            for row in valid_rows
        ],
        object,
    )
    scaled_deviations = len(quantized) * quantized - quantized.sum(axis=0)
    centred = scaled_deviations.astype(float) / len(quantized)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(quantized))
    assert len(rows) == len(valid_rows) * num_components
    for component in range(1, num_components + 1):
        component_rows = [rows[row["vec_id"], component] for row in valid_rows]
        expected = (
            centred @ eigenvectors[:, -component] / math.sqrt(eigenvalues[-component])
        )
        whitened = np.array([row["whitened"] for row in component_rows])
        assert np.abs(whitened - np.sign(whitened @ expected) * expected).max() < 1e-8
        assert [row["deviation"] for row in component_rows] == (
            scaled_deviations**2
        ).sum(axis=1).tolist()
        assert component_rows[0]["explained"] == pytest.approx(
            eigenvalues[-component] / eigenvalues.sum(), rel=1e-10
        )
        assert all(
            row["n"] == len(quantized) and row["identity_error"] < 1e-10
            for row in component_rows
        )


def test_job_matches_dense_eigendecomposition(spark, data_dir):
    rows = index_by_key(whitened_components(spark, data_dir), "vec_id", "component")
    assert_whitened(rows, read_table_rows(data_dir, "embeddings"), 32)


def test_job_drops_invalid_vectors_and_zero_variance_components(spark, tmp_path):
    valid_vectors = np.random.default_rng(2).standard_normal((4, 6)).tolist()
    vectors = [*valid_vectors, valid_vectors[0], *make_invalid_vectors(6)[:-1]]
    input_dir = write_table(
        tmp_path, "embeddings", [(i, vector, None) for i, vector in enumerate(vectors)]
    )
    rows = index_by_key(whitened_components(spark, input_dir), "vec_id", "component")
    assert_whitened(rows, read_table_rows(input_dir, "embeddings"), 3)


def test_deviation_is_null_on_bigint_overflow(spark, tmp_path):
    input_dir = write_table(
        tmp_path, "embeddings", [(0, [-1e12]), (1, [0.0]), (2, [1e12]), (3, [3e38])]
    )
    rows = index_by_key(whitened_components(spark, input_dir), "vec_id")
    assert {vec_id: row["deviation"] for vec_id, row in rows.items()} == {
        0: None,
        1: 0,
        2: None,
    }
    assert rows[2]["whitened"] == pytest.approx(math.sqrt(1.5))


def test_model_whitens_new_rows_and_preserves_columns(spark):
    points = 1e6 + np.random.default_rng(3).standard_normal((300, 5)) * [9, 5, 3, 1, 0]
    model = WhiteningModel.fit(
        with_conflicting_columns(embeddings(spark, [*points, *make_invalid_vectors(5)]))
    )
    assert (model.count, len(model.variances)) == (
        300,
        4,
    ) and model.explained.sum() == pytest.approx(1)
    new_df = embeddings(
        spark, [model.mean + 2 * model.components[:, 0], *make_invalid_vectors(5)]
    )
    (row,) = records(model.apply(with_conflicting_columns(new_df, "whitened")))
    assert row["whitened"] == pytest.approx(
        [2 / math.sqrt(model.variances[0]), 0, 0, 0], abs=1e-8
    )
    assert preserves_conflicting_columns([row])


def test_identical_vectors_have_no_components(spark):
    duplicates_df = embeddings(spark, [[0.1, 0.7]] * 7)
    assert [
        row["whitened"]
        for row in records(WhiteningModel.fit(duplicates_df).apply(duplicates_df))
    ] == [[]] * 7


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, 0)], [(1, [0.5, 0.25], 0)]],
    ids=["empty", "unusable", "single"],
)
def test_input_without_variance_returns_no_rows(spark, tmp_path, rows):
    assert whitened_components(
        spark, write_table(tmp_path, "embeddings", rows)
    ).isEmpty()


def test_saved_model_matches_job_and_reconstruction_error_equals_discarded_variance(
    spark, tmp_path, out
):
    quantized = np.random.default_rng(4).integers(-20, 20, (60, 4)) * [
        8.0,
        4.0,
        2.0,
        1.0,
    ]
    input_dir = write_table(
        tmp_path,
        "embeddings",
        [(i, vector, None) for i, vector in enumerate((quantized / 64).tolist())],
    )
    job_rows = index_by_key(
        whitened_components(spark, input_dir, 2, offset=0, model_dir=out),
        "vec_id",
        "component",
    )
    model = WhiteningModel.load(Warehouse(spark, out), "whitening")
    new_df = with_conflicting_columns(
        embeddings(spark, [*quantized, *make_invalid_vectors(4)]), "restored"
    )
    rows = index_by_key(model.restore(model.apply(new_df)), "vec_id")
    assert len(rows) == 60 and preserves_conflicting_columns(rows.values())
    assert all(
        rows[i]["whitened"][k - 1] == pytest.approx(row["whitened"])
        for (i, k), row in job_rows.items()
    )
    reconstruction_error = (
        (([rows[i]["restored"] for i in range(60)] - quantized) ** 2).sum(axis=1).mean()
    )
    assert reconstruction_error == pytest.approx(
        np.linalg.eigvalsh(np.cov(quantized.T, ddof=0))[:2].sum()
    )


def test_model_without_components_round_trips_and_restores_no_rows(spark, out):
    WhiteningModel(7, np.array([0.1, 0.7]), np.empty((2, 0)), np.empty(0)).save(
        Warehouse(spark, out), "flat"
    )
    model = WhiteningModel.load(Warehouse(spark, out), "flat")
    assert (model.count, model.mean.tolist(), model.components.shape) == (
        7,
        [0.1, 0.7],
        (2, 0),
    )
    assert not records(
        model.restore(model.apply(embeddings(spark, [[0.1, 0.7]], partitions=1)))
    )
