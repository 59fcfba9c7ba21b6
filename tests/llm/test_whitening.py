"""Whitening against plain covariances, on made-up vectors."""

import math

import numpy as np
import pytest

from staylens.llm.whitening import cross_products, whiten_vectors

VECTORS = "vec_id long, embedding array<double>, x int, n int, whitened string"


def whitened(spark, rows, **options):
    df = spark.createDataFrame([(i, v, 1, 2, "x") for i, v in rows], VECTORS).repartition(3)
    return whiten_vectors(df, **options).collect()


@pytest.mark.parametrize("low, high", [(-3, 4), (-(2 ** 63), 2 ** 63 - 1), (5, 6)])
def test_cross_products_are_exact(low, high):
    x = np.random.default_rng(2).integers(low, high, (150, 5))
    exact = x.astype(object)
    assert (cross_products(x) == exact.T @ exact).all()


@pytest.mark.parametrize("size", [1, 1e8])
def test_equals_plain_covariance(spark, size):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((300, 6)) * size * [1, 2, 3, 4, 5, 6]
    rows = [(i, v.tolist()) for i, v in enumerate([*vectors, *vectors[:90], vectors[0]])]
    odd = [None, [], [None] * 6, [math.nan] * 6, [1.0, 2.0, 3.0, 4.0, 5.0, math.inf], [1.0]]
    x = np.floor(256 * vectors).astype(np.int64).astype(object)
    n, sums = len(x), x.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(x.astype(float).T, bias=True))
    got = {(r.vec_id, r.component): r for r in whitened(spark, rows + [(1000 + i, v) for i, v in enumerate(odd)])}
    assert len(got) == 4 * len(rows)
    for c in range(1, 5):
        plain = (x - sums / n).astype(float) @ directions[:, -c] / math.sqrt(variances[-c])
        own = np.array([got[i, c].whitened for i in range(n)])
        assert min(abs(own - plain).max(), abs(own + plain).max()) < 1e-9
        assert got[0, c].explained == pytest.approx(variances[-c] / variances.sum())
    assert [int(got[i, 1].deviation) for i in range(n)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert {r.n for r in got.values()} == {n} and got[0, 1].identity_error < 1e-9
    assert got[300, 2].whitened == got[0, 2].whitened


def test_fewer_components_than_asked_for(spark):
    assert whitened(spark, []) == []
    assert whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []
    line = whitened(spark, [(i, [float(i), 2.0 * i, 0.0]) for i in range(5)])
    assert {r.component for r in line} == {1} and {r.explained for r in line} == {1.0}
