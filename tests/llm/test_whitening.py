from __future__ import annotations

import math

import numpy as np
import pytest

from pawledger.llm import whitening
from pawledger.llm.qdwh import polar_factor, symmetric_eigen
from pawledger.llm.whitening import fit_whitening, compute_moments
from tests.llm.corpora import with_conflicting_columns

SPECTRA = {
    "spread": np.linspace(-3, 5, 64),
    "graded": 10.0 ** -np.arange(30),
    "repeated": np.repeat([0.0, 1.0, 2.0], 7),
    "clustered": 1 + 1e-13 * np.arange(20),
    "one outlier": np.append(np.ones(40), 1e6),
    "huge": 1e200 * np.arange(1, 6),
    "zero": np.zeros(4),
    "single": np.array([2.0]),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    basis, _ = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues), len(eigenvalues)))
    )
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def make_vectors_df(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )


def assert_valid_eigendecomposition(matrix: np.ndarray) -> None:
    eigenvalues, eigenvectors = symmetric_eigen(matrix)
    tolerance = 1e-12 * np.abs(matrix).max()
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1], rel=0, abs=tolerance
    )
    assert matrix @ eigenvectors == pytest.approx(
        eigenvectors * eigenvalues, rel=0, abs=tolerance
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(matrix)), abs=1e-13
    )


def test_polar_factor_equals_matrix_sign():
    eigenvalues = np.array([-4, -1e-6, 1e-3, 2, 300])
    assert polar_factor(make_matrix_with_spectrum(eigenvalues)) == pytest.approx(
        make_matrix_with_spectrum(np.sign(eigenvalues)), abs=1e-9
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigendecomposition_is_accurate_to_double_precision(name):
    assert_valid_eigendecomposition(make_matrix_with_spectrum(SPECTRA[name]))


def test_decomposes_small_integer_matrices_when_shifts_equal_eigenvalues():
    rng = np.random.default_rng(2)
    for size in rng.integers(2, 7, 300):
        matrix = rng.integers(-1, 2, (size, size)) * (rng.random((size, size)) < 0.4)
        assert_valid_eigendecomposition((matrix + matrix.T).astype(float))


def test_whitening_matches_numpy_with_large_mean_offset(spark):
    rng = np.random.default_rng(3)
    points = 1e9 + rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12))
    points = np.vstack([points, np.tile(points[0], (200, 1))])
    vectors_df = make_vectors_df(spark, points.tolist())
    centered = points - 1e9 - (points - 1e9).mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(centered.T @ centered / len(points))

    model = fit_whitening(vectors_df, components=5)
    whitened_df = model.apply(vectors_df)
    actual = np.array([row.whitened for row in whitened_df.orderBy("vec_id").collect()])
    assert model.explained == pytest.approx(
        variances[:-6:-1] / variances.sum(), rel=1e-10
    )
    assert np.abs(actual) == pytest.approx(
        np.abs(centered @ eigenvectors / np.sqrt(variances))[:, :-6:-1], abs=1e-6
    )
    assert compute_moments(whitened_df, "whitened").identity_error < 1e-10


def test_whitening_handles_equal_variances(spark):
    vectors_df = make_vectors_df(spark, np.vstack([np.eye(3), -np.eye(3)]).tolist())
    model = fit_whitening(vectors_df)
    assert model.explained == pytest.approx([1 / 3] * 3)
    assert compute_moments(model.apply(vectors_df), "whitened").identity_error < 1e-12


def test_handles_edge_case_rows(spark_at_scale):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1e300, 0.0],
        [0.0] * 10_000,
    ]
    rows = [
        (1, [0.0, 0.0]),
        (1, [0.0, 0.0]),
        (None, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        *((3, vector) for vector in invalid_vectors),
    ]
    vectors_df = with_conflicting_columns(
        spark_at_scale.createDataFrame(rows, "vec_id long, embedding array<double>")
    )
    model = fit_whitening(vectors_df, components=8)
    actual = model.apply(vectors_df).collect()
    assert (model.moments.count, model.variances.tolist()) == (4, [pytest.approx(6.25)])
    assert [row.whitened for row in actual] == [
        pytest.approx([sign]) for sign in (-1, -1, 1, 1)
    ] + [None] * 8
    assert {row["row"] for row in actual} == {"own"}


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[0.1, 0.7]] * 7])
def test_zero_variance_input_has_no_components(spark, vectors):
    vectors_df = make_vectors_df(spark, vectors)
    assert [
        row.whitened for row in fit_whitening(vectors_df).apply(vectors_df).collect()
    ] == [[]] * len(vectors)


def test_rejects_too_many_dimensions(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="3 dimensions"):
        fit_whitening(make_vectors_df(spark, [[1.0, 2.0, 3.0]]))
