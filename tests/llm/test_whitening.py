"""Whitening against plain linear algebra in memory."""

from __future__ import annotations

import numpy as np
import pytest

from sorteio.llm.eigen import count_below, leading_eigenvectors, tridiagonal
from sorteio.llm.queries import whitened_embeddings
from sorteio.llm.whitening import fit_whitening, whiten

LAYOUT = "vec_id long, embedding array<double>, whitened string"


def _covariance(x: np.ndarray) -> np.ndarray:
    centred = x - x.mean(0)
    return centred.T @ centred / len(x)


@pytest.mark.parametrize("kind", ["random", "equal", "blocks", "diagonal", "one"])
def test_eigenvectors(kind):
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.standard_normal((30, 30)))[0]
    a = {"random": _covariance(rng.standard_normal((200, 30))),
         "equal": turn @ np.diag([5.0] * 3 + [2.0] * 27) @ turn.T,
         "blocks": np.kron(np.eye(10), np.array([[2.0, 1, 0], [1, 2, 1], [0, 1, 2]])),
         "diagonal": np.diag(np.arange(30.0)), "one": np.array([[4.0]])}[kind]
    a = (a + a.T) / 2
    values, vectors = leading_eigenvectors(a, 5)
    expected = np.linalg.eigvalsh(a)[::-1][:5]
    assert np.allclose(values, expected, rtol=1e-13, atol=1e-13)
    assert np.allclose(a @ vectors, vectors * values, atol=1e-11)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_count_below_counts_eigenvalues():
    a = _covariance(np.random.default_rng(1).standard_normal((50, 12)))
    diagonal, off, _ = tridiagonal(a)
    values = np.linalg.eigvalsh(a)
    middles = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
    assert count_below(diagonal, off, middles).tolist() == list(range(13))


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((400, 8)) @ rng.standard_normal((8, 8)) + 3
    rows = [(i, v.tolist(), "own") for i, v in enumerate(x)]
    odd = [(900, None, None), (901, [], None), (902, [1.0] * 7 + [None], None), (903, [float("nan")] * 8, None), (904, [1.0, 2.0], None)]
    df = spark.createDataFrame(rows + rows[:50] * 3 + odd, LAYOUT)
    fitted = fit_whitening(df, 3)
    assert fitted.count == 400 and fitted.identity_error < 1e-10
    assert np.isclose(fitted.total_variance, np.trace(_covariance(x)))
    found = {r.vec_id: r.whitened for r in whiten(df, fitted).collect()}
    assert len(found) == 400 and whiten(df, fitted).count() == 550
    w = np.array([found[i] for i in range(400)])
    assert np.allclose(_covariance(w), np.eye(3), atol=1e-9)


def test_without_variance_or_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], None) for i in range(5)], LAYOUT)
    fitted = fit_whitening(same, 2)
    assert fitted.count == 1 and not len(fitted.variances)
    assert fit_whitening(same.limit(0), 2) is None
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], None) for i in range(5)], LAYOUT)
    assert len(fit_whitening(line, 2).variances) == 1


def test_embeddings_table(spark, tmp_path):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((60, 6)) * [5, 4, 3, 2, 1, 1]
    x[7] = x[3]
    rows = [(i, v.tolist(), None) for i, v in enumerate(x)] + [(None, x[0].tolist(), None), (99, [float("inf")] * 6, None)]
    spark.createDataFrame(rows, LAYOUT).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(got) == 61 * 4
    whole = np.floor(256 * x).astype(int)
    fit = np.unique(whole, axis=0)
    n, s = len(fit), fit.sum(0)
    assert n == 59
    values, vectors = np.linalg.eigh(_covariance(fit.astype(float)))
    values, vectors = values[::-1], vectors[:, ::-1]
    w = (whole - s / n) @ vectors / np.sqrt(values)
    for r in got:
        if r.vec_id is not None:
            assert (r.n, r.deviation) == (n, int(((n * whole[r.vec_id] - s) ** 2).sum()))
            assert np.isclose(abs(r.whitened), abs(w[r.vec_id, r.component - 1]), atol=1e-9)
            assert np.isclose(r.explained, values[r.component - 1] / values.sum()) and r.identity_error < 1e-4


def test_a_distance_beyond_a_long_is_null(spark, tmp_path):
    spark.createDataFrame([(1, [1e300, 0.0], None), (2, [0.0, 1.0], None), (3, [0.5, 2.0], None)], LAYOUT).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert {r.deviation for r in whitened_embeddings(spark, str(tmp_path)).collect()} == {None}
