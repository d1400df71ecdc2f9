"""Whitening against NumPy's eigenvectors, and its solver on matrices that are hard to take apart."""

import math

import numpy as np
import pytest

from clickguard.llm import whitening
from clickguard.llm.bidiagonal import bidiagonal, right_vectors, squared_singular_values

R = np.random.default_rng(5)
MATRICES = {
    "random": R.normal(size=(30, 30)),
    "graded": np.diag(10.0 ** -np.arange(14)) @ np.triu(np.ones((14, 14))),
    "equal values": np.diag([3.0, 3, 3, 1, 1, 0, 0]),
    "nearly equal values": np.eye(20) + 1e-9 * R.normal(size=(20, 20)),
    "few dimensions used": np.vstack([R.normal(size=(3, 12)), np.zeros((9, 12))]),
    "equal columns": np.ones((6, 6)),
    "one entry": np.array([[2.0]]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_singular_values_and_vectors(name):
    a = MATRICES[name]
    diagonal, above, right = bidiagonal(a)
    squares = squared_singular_values(diagonal, above)
    expected = np.linalg.svd(a, compute_uv=False) ** 2
    assert np.allclose(squares, expected, rtol=1e-12, atol=1e-13 * expected[0])
    k = int((squares[:4] > 1e-20 * squares[0]).sum())
    vectors = right @ right_vectors(diagonal, above, squares[:k])
    assert np.abs(vectors.T @ vectors - np.eye(k)).max() < 1e-13
    assert np.abs(a.T @ (a @ vectors) - vectors * squares[:k]).max() < 1e-13 * squares[0]


def test_small_singular_values_keep_their_accuracy():
    q = np.array([1.0, 1e-8, 1e-16])
    assert squared_singular_values(q, np.zeros(2)) == pytest.approx(sorted(q**2, reverse=True), rel=1e-14)


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, whitened string, n int")


def steps(v):
    return None if v is None or not v or any(c is None or not math.isfinite(c) for c in v) else [math.floor(256 * np.float64(np.float32(c))) for c in v]


def test_whitened_rows(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    vectors = (R.normal(size=(60, 7)) @ np.diag([9, 5, 3, 2, 1, 1, 0])).tolist()
    vectors += [vectors[0]] * 40 + [None, [], [1.0, None, *[0.0] * 5], [math.nan] * 7, [math.inf, *[0.0] * 6]]
    df = table(spark, [(i % 90, v, "old", 1) for i, v in enumerate(vectors)]).repartition(9)
    x = df.withColumn("x", whitening.steps_of("embedding")).where("x is not null")
    model = whitening.fit(x)
    kept = np.array([s for v in vectors if (s := steps(v))])
    distinct = np.unique(kept, axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert model.n == len(distinct) == 60
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-10)
    assert model.identity_error < 1e-9
    signs = np.sign((model.directions * directions[:, ::-1][:, :4]).sum(0))
    expected = (kept - distinct.mean(0)) @ (directions[:, ::-1][:, :4] * signs) / np.sqrt(values[::-1][:4])
    rows = whitening.whiten(x, model).collect()
    found = sorted((*r["whitened"], r["deviation"]) for r in rows)
    deviation = ((60 * kept - distinct.sum(0)) ** 2).sum(1)
    assert np.allclose(found, sorted((*y, d) for y, d in zip(expected.tolist(), deviation.tolist())), atol=1e-8)
    assert sorted(rows[0].asDict()) == ["deviation", "embedding", "n", "vec_id", "whitened"]


def test_without_variance(spark):
    for rows in ([], [(1, None, "", 1)], [(1, [1.0, 2.0], "", 1)] * 3):
        model = whitening.fit(table(spark, rows).select(whitening.steps_of("embedding").alias("x")))
        assert model is None if not rows or rows[0][1] is None else len(model.variances) == 0
