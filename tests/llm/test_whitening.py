"""Whitening against plain integer sums and NumPy's own covariance."""

import math

import numpy as np
import pytest

from tripwright.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, x string"


def whitened(spark, rows):
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    return whitening.whiten(whitening.whole_vectors(table, "vec_id", "embedding")).collect()


@pytest.mark.parametrize("spread", [1, 1000, 1 << 40, 1 << 62])
def test_cross_products_are_exact(spread):
    rows = np.random.default_rng(spread).integers(-spread, spread, (131, 5))
    exact = rows.astype(object)
    assert (whitening.cross_products(rows) == exact.T @ exact).all()


def test_equals_direct_computation(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.5, 0.2] + 0.7).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900 + i, vectors[0]) for i in range(200)]
    x = np.floor(np.array([v for _, v in rows]) * 256).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov(distinct.T, bias=True)
    variances, directions = np.linalg.eigh(covariance)
    got = {(r.vec_id, r.component): r for r in whitened(spark, rows)}
    assert len(got) == 4 * len(rows)
    for component in range(1, 5):
        expected = (x - sums / n) @ directions[:, -component] / math.sqrt(variances[-component])
        found = np.array([got[i, component].whitened for i, _ in rows])
        assert np.allclose(found, expected, atol=1e-9) or np.allclose(found, -expected, atol=1e-9)
        for place, (i, _) in enumerate(rows):
            r = got[i, component]
            assert (r.n, r.deviation) == (n, int(((n * x[place] - sums) ** 2).sum()))
            assert r.explained == pytest.approx(variances[-component] / np.trace(covariance))
            assert r.identity_error < 1e-9


def test_odd_rows(spark):
    """Unusable vectors are left out, lengths are kept apart, and values beyond 64 bits don't fail."""
    rows = [
        (1, [0.0, 1.0]), (2, [1.0, 1.0]), (None, [1.0, 1.0]), (2, [-0.0, 1.0]),
        (3, None), (4, []), (5, [1.0, None]), (6, [float("nan"), 0.0]), (7, [float("inf"), 0.0]),
        (8, [5.0]), (9, [1e300, 0.0, 0.0]), (10, [-1e300, 1.0, 0.0]),
    ]
    got = whitened(spark, rows)
    flat = sorted((r for r in got if r.vec_id not in (9, 10)), key=lambda r: (r.vec_id is None, r.vec_id))
    # Two distinct vectors of two entries differ in one direction only; the single one-entry vector in none.
    assert [(r.vec_id, r.component, r.n, r.deviation) for r in flat] == [(i, 1, 2, 256**2) for i in (1, 2, 2, None)]
    assert [abs(r.whitened) for r in flat] == pytest.approx([1.0] * 4)
    assert [(r.component, r.n, r.deviation) for r in got if r.vec_id in (9, 10)] == [(1, 2, None)] * 2


def test_empty_table(spark):
    assert whitened(spark, []) == []


def test_squares_at_the_edge_of_64_bits():
    rows = np.array([[3, 4], [3_000_000_000, 1], [3_037_000_499, 0], [3_037_000_500, 0], [1 << 40, 0]])
    assert whitening._squares(rows) == [25, 9 * 10**18 + 1, 3_037_000_499**2, None, None]
