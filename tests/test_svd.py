"""Truncated SVD of the bio TF-IDF matrix against NumPy's dense SVD on the smallest tables."""

import os

import numpy as np

from quarry.operators import decomposition


def test_many_passes_and_restarts_match_dense_svd(spark, monkeypatch):
    monkeypatch.setattr(decomposition, "BLOCKS", 3)
    rng = np.random.default_rng(3)
    A = rng.normal(size=(400, 300)) * (rng.random((400, 300)) < 0.1)
    rows = [(f"row {i}", f"{j:03}", float(A[i, j])) for i, j in zip(*np.nonzero(A))]
    table = spark.createDataFrame(rows, "name string, term string, weight double").repartition(3)
    got = {r.name: r.components for r in decomposition.truncated_svd(table, "name", 10).collect()}
    vt = np.linalg.svd(A, full_matrices=False)[2][:10]
    V = vt.T * np.sign(vt[np.arange(10), np.abs(vt).argmax(axis=1)])
    assert np.allclose([got[f"row {i}"] for i in range(400)], A @ V, atol=1e-7)


def test_tiny_matrices(spark):
    schema = "name long, term string, weight double"
    assert decomposition.truncated_svd(spark.createDataFrame([], schema), "name").isEmpty()
    one = decomposition.truncated_svd(spark.createDataFrame([(1, "a", 2.0), (2, "a", -1.0)], schema), "name")
    assert {r.name: r.components for r in one.collect()} == {1: [2.0], 2: [-1.0]}
