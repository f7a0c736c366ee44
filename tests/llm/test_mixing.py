"""Targets, nearness and repeatability of source mixes. Texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from tripwright.llm import mixing as m


def test_full_sources_pass_their_excess_on():
    assert m.word_targets([100, 100], [3, 1], 200, 2) == [150, 50]
    assert m.word_targets([10, 100, 100], [3, 1, 2], 315, 2) == [20, 295 / 3, 590 / 3]
    assert m.word_targets([0, 0], [1, 1], 0, 2) == [0, 0]


def test_tree_deals_every_block_once_in_even_shards():
    dealt = np.array(m.split_blocks([40, 7, 0, 200], 5, np.random.default_rng(3)))
    assert dealt.sum(axis=0).tolist() == [40, 7, 0, 200]
    assert set(dealt.sum(axis=1)) <= {49, 50}


def rows():
    rng = random.Random(5)
    long = [(900 + i, "w " * 5000, "en", "a", 1) for i in range(3)]
    odd = [(None, "x y", None, "b", None), (1, None, None, "b", 0), (2, "", "en", None, 0), (2, "", "en", None, 0)]
    return long + odd + [(i, "word " * rng.randint(1, 300), "en", rng.choice(["a", "b", "c", "é", None]), 1) for i in range(10, 800)]


def test_taken_words_come_near_the_targets_and_reruns_agree(documents):
    docs = documents(rows())
    taken = m.mix_sources(docs).select("doc.*", "size", "source_size", "target", "shards").collect()
    assert len(taken) == len(rows())
    per = {}
    for r in taken:
        assert len(r.shards) <= 2 and all(0 <= s < 16 for s in r.shards)
        words, _, _ = per.get(r.source, (0, 0, 0))
        per[r.source] = words + len(r.shards) * r["size"], r.target, r.source_size
    assert set(per) == {"a", "b", "c", "é", None}
    for words, target, size in per.values():
        assert abs(words - target) <= 0.002 * size + 2
    assert abs(sum(t for _, t, _ in per.values()) - 1.5 * sum(s for _, _, s in per.values())) < 1e-3
    again = m.mix_sources(docs.repartition(7)).select("doc.*", "shards").collect()
    key = lambda r: (r.doc_id or -1, r.text or "", r.source or "", tuple(r.shards))
    assert sorted(map(key, again)) == sorted(map(key, taken))


def test_mix_repeats_whole_documents(documents):
    docs = documents(rows()).withColumns({"size": F.lit(1), "doc": F.lit(2), "shards": F.lit(3)})
    mixed = m.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select("text").distinct().join(docs, "text", "left_anti").count() == 0
    assert mixed.groupBy("doc_id", "text").count().agg(F.max("count")).first()[0] <= 2
    assert m.mixed_documents(documents([])).count() == 0
