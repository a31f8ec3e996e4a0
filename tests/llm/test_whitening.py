import numpy as np
import pytest
from pyspark.sql import functions as F

from tagpulse.llm.whitening import fit, whiten


def table(spark, rows):
    rows = [(i, None if r is None else [None if c is None else float(c) for c in r], 1.0) for i, r in enumerate(rows)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened double").repartition(3)


def by_hand(rows):
    """The covariance's eigenvalues and eigenvectors, from all distinct vectors in memory."""
    x = np.unique(np.floor(256 * np.array(rows, float)), axis=0)
    _, deviations, vectors = np.linalg.svd(x - x.mean(0), full_matrices=False)
    return x, deviations**2 / len(x), vectors


@pytest.fixture(scope="module")
def rows():
    make = np.random.default_rng(3)
    rows = make.normal(size=(400, 6)) @ np.diag([9, 5, 3, 2, 1, 0.5]) + 1000
    return np.concatenate([rows, np.repeat(rows[:1], 150, 0)])


def test_equals_eigenvectors_in_memory(spark, rows):
    df = table(spark, rows)
    model = fit(df)
    x, values, vectors = by_hand(rows)
    assert model.n == len(x) == 400 and model.sums == tuple(x.sum(0).astype(int))
    assert np.allclose(np.abs((model.components * vectors[:4]).sum(1)), 1, atol=1e-12)
    assert np.allclose(model.variances, values[:4], rtol=1e-10)
    assert np.allclose(model.explained, values[:4] / values.sum(), rtol=1e-10)
    assert model.identity_error < 1e-9
    found = whiten(df, model).orderBy("vec_id", "component").toPandas()
    assert len(found) == 4 * len(rows)
    whole = np.floor(256 * rows)
    expected = (whole - x.mean(0)) @ model.components.T / np.sqrt(values[:4])
    assert np.allclose(found["whitened"].to_numpy().reshape(-1, 4), expected, atol=1e-9)
    exact = [sum((model.n * int(c) - s) ** 2 for c, s in zip(row, model.sums)) for row in whole]
    assert found["deviation"][::4].tolist() == exact


def test_directions_that_nearly_or_fully_depend_on_others(spark):
    make = np.random.default_rng(4)
    a, b = make.integers(-9_000_000, 9_000_000, (2, 300))
    rows = np.c_[a, a + make.integers(0, 2, 300), np.zeros(300), b, 2 * b] / 256
    model = fit(table(spark, rows), components=5)
    assert len(model.variances) == 3  # one direction is constant, one is twice another
    x, values, vectors = by_hand(rows)
    assert np.allclose(model.variances, values[:3], rtol=1e-6)
    assert model.identity_error < 1e-4


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [[1, 2], [1, 2], [3, 5], None, [None, 1], [inf, 1], [nan, 0], [1], [], [-0.0, 1e-9], [0.0, 0.0]]
    df = table(spark, rows)
    model = fit(df)
    assert (model.n, model.sums) == (3, (1024, 1792))
    found = whiten(df, model)
    assert sorted(r[0] for r in found.select("vec_id").distinct().collect()) == [0, 1, 2, 9, 10]


def test_too_large_for_a_long(spark):
    df = table(spark, [[1e7, 1], [-1e7, 2], [3e7, 5]])
    model = fit(df)
    exact = [sum((3 * int(256 * c) - s) ** 2 for c, s in zip(r, model.sums)) for r in ([1e7, 1], [-1e7, 2], [3e7, 5])]
    found = {r["vec_id"]: r["deviation"] for r in whiten(df, model).collect()}
    assert [found[i] for i in range(3)] == [x if x < 2**63 else None for x in exact]


def test_nothing_to_learn(spark):
    for rows in ([], [None], [[1, 2], [1, 2]], [[]]):
        df = table(spark, rows)
        assert whiten(df, fit(df)).count() == 0


def test_clashing_names(spark):
    df = table(spark, [[1, 2], [2, 7], [3, 1]]).withColumnRenamed("vec_id", "component_id")
    assert whiten(df.withColumn("x", F.lit(1)), fit(df), "component_id").count() == 6
