"""Whitening against numpy's eigenvalues, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.whitening import count_above, fit_whitening, leading_eigenpairs, tridiagonal, whiten

RANDOM = np.random.default_rng(5)
MIXED = RANDOM.normal(size=(40, 90)) * np.geomspace(1, 1e6, 90)
TURNED = np.linalg.qr(RANDOM.normal(size=(30, 30)))[0]
MATRICES = {
    "full": MIXED @ MIXED.T, "one entry": np.array([[3.0]]), "zeros": np.zeros((4, 4)), "equal eigenvalues": np.eye(6),
    "groups of equal ones": TURNED @ np.diag([5.0] * 10 + [1.0] * 15 + [0.0] * 5) @ TURNED.T, "rank one": np.ones((8, 8)),
    "close ones": TURNED @ np.diag(1 + np.arange(30) * 1e-13) @ TURNED.T, "negative": -np.diag(np.arange(5.0)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_leading_eigenpairs(name):
    matrix = MATRICES[name]
    size = np.abs(matrix).max() + 1e-300
    values, vectors = leading_eigenpairs(matrix, 32)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:32], rtol=0, atol=1e-11 * size * len(matrix))
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.abs(vectors @ matrix - values[:, None] * vectors).max() <= 1e-11 * size * len(matrix)


def test_counts_of_eigenvalues_above_a_shift():
    matrix = MATRICES["full"]
    exact = np.linalg.eigvalsh(matrix)
    shifts = np.concatenate([(exact[1:] + exact[:-1]) / 2, [exact[0] - 1, exact[-1] + 1]])
    assert (count_above(*tridiagonal(matrix), shifts) == [(exact > s).sum() for s in shifts]).all()


def test_whitened_vectors_are_uncorrelated(spark):
    x = (RANDOM.normal(size=(500, 8)) @ RANDOM.normal(size=(8, 8)) * 1000).astype(np.int64) + 10**9
    rows = [(i, v.tolist(), "own") for i, v in enumerate(x)]
    odd = [(1000, None, "own"), (1001, [1, None], "own"), (1002, [], "own"), (1003, [1, 2], "own")]
    df = spark.createDataFrame([*rows, *odd], "id long, vector array<long>, whitened string").repartition(5)
    model = fit_whitening(df, components=5)
    got = {r.id: r.whitened for r in whiten(df, model).collect()}
    assert sorted(got) == list(range(500))
    w = np.array([got[i] for i in range(500)])
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 500)
    assert np.allclose(model.values, values[::-1][:5]) and np.isclose(model.trace, values.sum())
    expected = centred @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs(w), np.abs(expected), atol=1e-8)
    assert np.abs(w.T @ w / 500 - np.eye(5)).max() < 1e-10 and model.identity_error < 1e-10


def test_vectors_that_do_not_differ(spark):
    same = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "id long, vector array<long>")
    assert [r.whitened for r in whiten(same, fit_whitening(same)).collect()] == [[None, None]] * 2
    line = spark.createDataFrame([(1, [0, 5]), (2, [2, 5])], "id long, vector array<long>")
    got = {r.id: r.whitened for r in whiten(line, fit_whitening(line)).collect()}
    assert abs(got[1][0]) == 1 and got[1][0] == -got[2][0] and got[1][1] is None
    assert fit_whitening(same.limit(0)) is None and fit_whitening(same.withColumn("vector", F.lit(None).cast("array<long>"))) is None
