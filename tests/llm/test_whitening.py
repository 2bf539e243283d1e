"""Whitening against numpy, and eigenvectors of matrices with known ones."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerflow.llm.whitening import refined_eigenvectors, whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, n string"


@pytest.fixture
def table(spark):
    return lambda vectors: spark.createDataFrame([(k, v, "clash") for k, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("values", [np.arange(1, 25.0), np.repeat([1.0, 2.0, 5.0], 8), 3 + 1e-9 * np.arange(24), np.r_[np.zeros(20), 1e-3, 1, 1 + 1e-12, 9]])
def test_eigenvectors_reach_full_precision(values):
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(24, 24)))[0].astype(np.longdouble)
    for _ in range(3):  # exactly orthogonal beyond double precision
        turn = turn @ (3 * np.eye(24) - turn.T @ turn) / 2
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = refined_eigenvectors(matrix)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-15 * values.max()
    assert np.abs(vectors.T @ vectors - np.eye(24)).max() < 1e-17
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-16 * values.max()


def test_equals_numpy_and_leaves_out_unusable_vectors(table):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(60, 5)) * [5, 3, 2, 1, 0.5]).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = whiten_embeddings(table(good + odd + good[:7] * 3), n_components=3).toPandas().sort_values(["vec_id", "component"])
    assert sorted(set(rows.vec_id)) == [*range(60), *range(66, 87)] and len(rows) == 81 * 3
    x = np.floor(64 * np.array(good)).astype(np.int64) + 1_000_000
    far = len(x) * x - x.sum(axis=0)
    assert set(rows.n) == {60} and rows.deviation[rows.vec_id < 60].tolist() == np.repeat((far**2).sum(axis=1), 3).tolist()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    white = rows.whitened[rows.vec_id < 60].to_numpy().reshape(60, 3)
    plain = far / 60 @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.abs(white - plain * np.sign((white * plain).sum(axis=0))).max() < 1e-10
    assert rows.explained[:3].to_numpy() == pytest.approx(values[::-1][:3] / values.sum()) and rows.identity_error.max() < 1e-12


def test_huge_entries_equal_vectors_and_no_rows(table):
    """Next to the huge first entry, the second has no variance to speak of."""
    huge = whiten_embeddings(table([[3e38, 0.0], [-3e38, 1.0], [0.0, 5.0], [0.0, 5.0]])).collect()
    assert len(huge) == 4 and all(r.deviation is None or r.deviation > 0 for r in huge) and huge[0].identity_error < 1e-4
    assert whiten_embeddings(table([[1.0, 2.0]] * 3)).count() == 0
    assert whiten_embeddings(table([None])).count() == 0
    assert whiten_embeddings(table([[1.0]]).limit(0)).count() == 0
