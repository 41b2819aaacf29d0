"""Whitening against a full eigendecomposition, on vectors made up for the test."""

import numpy as np

from feedweave.llm import whitening as W

VECTORS = "vec_id long, embedding array<double>, x string"


def whitened(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "clash") for i, v in enumerate(vectors)]
    return W.whiten(spark.createDataFrame(rows, VECTORS)).orderBy("vec_id").collect()


def compare(got, vectors, count=4):
    x = np.floor(np.array(vectors, float) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    variances, components = np.linalg.eigh(centred.T @ centred / n)
    variances, components = variances[::-1][:count], components[:, ::-1][:, :count]
    expected = (x - sums / n) @ components / np.sqrt(variances)
    found = np.array([r["whitened"] for r in got])
    signs = np.sign((found * expected).sum(axis=0))
    assert np.abs(found - expected * signs).max() < 1e-8
    assert np.allclose(got[0]["explained"], variances / np.trace(centred.T @ centred / n), rtol=1e-10)
    assert [r["deviation"] for r in got] == np.square(n * x - sums).sum(axis=1).tolist()
    assert {r["n"] for r in got} == {n} and got[0]["identity_error"] < 1e-8


def test_equals_eigendecomposition(spark):
    chance = np.random.default_rng(0)
    vectors = chance.normal(size=(300, 12)) * np.linspace(1, 3, 12)
    vectors[5:90] = vectors[4]  # copies weigh no more than one
    compare(whitened(spark, vectors), vectors)


def test_odd_vectors_are_left_out(spark):
    chance = np.random.default_rng(1)
    vectors = chance.normal(size=(40, 5)).tolist()
    got = whitened(spark, [*vectors, None, [1, 2, None, 4, 5], [1, 2, float("nan"), 4, 5], [float("-inf"), 0, 0, 0, 0]])
    assert [r["vec_id"] for r in got] == list(range(40)) and {r["x"] for r in got} == {"clash"}
    compare(got, vectors)


def test_equal_variances_are_all_found(spark):
    corners = [[s if i == k else 0 for i in range(6)] for k in range(6) for s in (-1, 1)]
    got = whitened(spark, corners)
    assert np.allclose(got[0]["explained"], [1 / 6] * 4) and got[0]["identity_error"] < 1e-8


def test_fewer_components_than_wanted(spark):
    assert len(whitened(spark, [[0, 0, 0], [1, 1, 0], [2, 2, 0]])[0]["whitened"]) == 1
    assert whitened(spark, [[1, 2], [1, 2]])[0]["whitened"] == []
    assert whitened(spark, [None, None]) == []
    rows = spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert W.whitened_entries(rows.limit(0)).collect() == W.whitened_entries(rows).collect() == []


def test_short_vectors_are_filled_up(spark):
    vectors = [[1, 2, 3], [4, 1], [0, 5, 1], [2, 2, 2], []]
    full = [(v + [0, 0, 0])[:3] for v in vectors]
    assert [r["deviation"] for r in whitened(spark, vectors)] == [r["deviation"] for r in whitened(spark, full)]
