"""Search results against all inner products. Vectors are made up."""

import math

import numpy as np

from tripwright.llm import top_k as t


def table(spark, rows):
    return t.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding")


def brute_force(rows, k):
    whole = {i: [math.floor(float(np.float32(x)) * 1024) for x in v] for i, v in rows}
    for q in (i for i in whole if i % 100 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))


def test_results_match_all_products(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 16))
    rows = [(i, (centres[i % 5] + rng.normal(size=16) * 0.3).tolist()) for i in range(2500)]
    rows += [(3000 + i, rows[7][1]) for i in range(30)] + [(4000, [1.0, 2.0]), (4001, [0.5, -1.0]), (4100, [0.0] * 16)]
    odd = [(5000, None), (5001, [float("nan")] * 16), (5002, [None] * 16), (5003, []), (5100, [float("inf")] * 16)]
    vectors = table(spark, rows + odd)
    got = t.top_k(vectors.filter("vec_id % 100 = 0"), vectors.repartition(3), 10).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(rows, 10))


def test_few_or_no_candidates(spark):
    few = table(spark, [(0, [1.0]), (1, [2.0])])
    assert [tuple(r) for r in t.top_k(few.filter("vec_id = 0"), few).collect()] == [(0, 1, 1, 1024 * 2048)]
    none = table(spark, [])
    assert t.top_k(none, none).count() == 0


def test_lists_rule_out_most_candidates():
    rng = np.random.default_rng(7)
    lists = rng.normal(size=(2, 8000)) * 1000
    whole = lists.sum(axis=0)
    first = t.contenders(lists, -np.inf, 10)
    assert set(np.argsort(-whole)[:10]) <= set(first) and len(first) < 800
    # A score known from earlier candidates rules out more, but never one that reaches it.
    bar = np.sort(whole)[-3]
    later = t.contenders(lists, bar, 10)
    assert set(np.flatnonzero(whole >= bar)) <= set(later) and len(later) <= len(first)


def test_scores_beyond_the_exact_range_of_doubles(spark):
    rows = [(i, [1e5 + i / 1024, 9e4, -7e4 + i / 512]) for i in range(0, 60)]
    vectors = t.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    whole = {i: [math.floor(x * 1024) for x in v] for i, v in rows}
    scores = sorted((-sum(a * b for a, b in zip(whole[0], v)), i) for i, v in whole.items() if i)[:10]
    got = t.top_k(vectors.filter("vec_id = 0"), vectors).orderBy("rank").collect()
    assert [(r.score, r.vec_id) for r in got] == [(-s, i) for s, i in scores]
