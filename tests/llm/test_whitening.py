"""Tests for whitening against a float64 reference and eigenpair refinement on difficult spectra."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from caserelay.llm import whitening
from caserelay.llm.whitening import WhiteningTransform, refined_eigenpairs
from tests.llm.texts import with_conflicting_columns

SPECTRA = {
    "spread": np.linspace(1, 50, 40),
    "graded": np.logspace(0, -12, 40),
    "closer than float32 sees": np.r_[
        1 + 1e-9 * np.arange(12), 2 + 1e-11 * np.arange(3), 5, 9
    ],
    "clusters within a cluster": np.r_[
        1 + 1e-13 * np.arange(4), 1 + 1e-6 * np.arange(1, 9), 3
    ],
    "on the edge of a cluster": 1 + np.cumsum(np.logspace(-8, -1, 60)),
    "tied": np.r_[np.ones(10), np.full(10, 4.0), np.zeros(5)],
    "all equal": np.full(16, 7.0),
    "beyond float32's range": 1e60 * np.linspace(1, 2, 8),
    "large": np.random.default_rng(0).uniform(0.5, 1, 384),
    "single": np.array([3.0]),
}


def make_matrix_with_spectrum(eigvals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigvecs = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigvals), len(eigvals)))
    ).Q
    matrix = (eigvecs * np.sort(eigvals)[::-1]) @ eigvecs.T
    return (matrix + matrix.T) / 2, eigvecs


def make_vector_df(spark, vectors: list, partitions: int = 3):
    embeddings = pa.array(vectors, pa.list_(pa.float64()))
    rows = pa.table(
        {"vec_id": pa.array(range(len(vectors)), pa.int64()), "embedding": embeddings}
    )
    return spark.createDataFrame(rows).repartition(partitions, "vec_id")


def generate_correlated_vectors(count: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(2)
    return rng.normal(size=(count, dim)) @ rng.normal(size=(dim, dim))


@pytest.mark.parametrize("name", SPECTRA)
def test_refinement_reaches_double_precision(name):
    matrix, _ = make_matrix_with_spectrum(SPECTRA[name])
    eigvals, eigvecs = refined_eigenpairs(matrix)
    tolerance = 1e-13 * SPECTRA[name].max()
    assert np.abs(eigvals - np.sort(SPECTRA[name])[::-1]).max() < tolerance
    assert np.abs(matrix @ eigvecs - eigvecs * eigvals).max() < tolerance
    assert np.abs(eigvecs.T @ eigvecs - np.eye(len(eigvals))).max() < 1e-13


def test_eigensolver_uses_only_float32_and_clusters_require_separate_solves(
    monkeypatch,
):
    matrix, eigvecs = make_matrix_with_spectrum(SPECTRA["closer than float32 sees"])
    original_eigh, eigh_inputs = np.linalg.eigh, []
    monkeypatch.setattr(
        np.linalg, "eigh", lambda a: eigh_inputs.append(a) or original_eigh(a)
    )
    assert (
        np.abs((refined_eigenpairs(matrix)[1] * eigvecs).sum(axis=0)).min() > 1 - 1e-6
    )
    assert {a.dtype for a in eigh_inputs} == {np.dtype(np.float32)} and len(
        eigh_inputs
    ) > 1

    monkeypatch.setattr(whitening, "_clusters", lambda values, least_gap: [])
    with pytest.raises(ArithmeticError):
        refined_eigenpairs(matrix)


def test_fit_matches_reference_with_large_mean_offset(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 3)
    points = np.round(generate_correlated_vectors(700, 12) * 1024) / 1024
    points = np.vstack([points, np.tile(points[0], (350, 1))])
    df = make_vector_df(spark, (points + 2.0**30).tolist(), partitions=11)
    model = WhiteningTransform.fit(df, components=5)

    eigvals, eigvecs = np.linalg.eigh(np.cov(points.T, bias=True))
    expected = (points - points.mean(axis=0)) @ (eigvecs / np.sqrt(eigvals))[:, :-6:-1]
    actual = np.array(
        [row.whitened for row in model.transform(df).orderBy("vec_id").collect()]
    )
    assert np.abs(actual - expected * np.sign(actual[1] * expected[1])).max() < 1e-6
    assert np.allclose(model.explained, eigvals[:-6:-1] / eigvals.sum(), rtol=1e-7)
    assert model.count == len(points) and model.identity_error(df) < 1e-7
    assert model.identity_error(
        make_vector_df(spark, (2 * points).tolist())
    ) == pytest.approx(3)


def test_drops_invalid_vectors_and_preserves_other_columns(spark):
    valid = generate_correlated_vectors(30, 3).tolist()
    invalid = [
        None,
        [],
        [1, None, 2],
        [np.nan, 0, 0],
        [0, -np.inf, 0],
        [1, 2],
        [0.5] * 100_000,
    ]
    df = with_conflicting_columns(
        make_vector_df(spark, valid + invalid), "whitened vector length"
    )
    model = WhiteningTransform.fit(df)
    actual = model.transform(df).collect()
    assert model.count == 30 and sorted(row.vec_id for row in actual) == list(range(30))
    assert all(
        len(row.whitened) == 3 and row.vector == row["a.b"] == "mine" for row in actual
    )


@pytest.mark.parametrize(
    ("vectors", "usable", "components"),
    [
        ([], 0, 0),
        ([None, [np.nan]], 0, 0),
        ([[0.1, 0.7]], 1, 0),
        ([[0.1, 0.7]] * 7, 7, 0),
        ([[n / 3, 2 * n / 3, 5] for n in range(9)], 9, 1),
        ([[1, 0], [-1, 0], [0, 1], [0, -1]], 4, 2),
        ([[1], [2], [0, 1], [0, 3]], 2, 1),
    ],
)
def test_excludes_zero_variance_components(spark, vectors, usable, components):
    df = make_vector_df(spark, vectors)
    model = WhiteningTransform.fit(df)
    assert [len(row.whitened) for row in model.transform(df).collect()] == [
        components
    ] * usable
    assert model.identity_error(df) < 1e-12
