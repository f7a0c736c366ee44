"""Collocations against plain counters over all texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tripwright.llm import collocations


def plain_collocations(rows, min_count, reported):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for length in range(1, 6):
                counts[lang].update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    found = []
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        ranked = []
        for p, a in common.items():
            if any(len(q) > len(p) and b >= a and inside(p, q) for q, b in common.items()):
                continue
            cuts = [(1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:reported], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    words = ["the", "The", "of", "tram", "stop", "über", "naïve", "a", "日本", "x y"]
    phrases = ["new north line", "ring road stop", "the the", "of the tram of the tram"]
    prose = lambda n: "".join(rng.choice(words if rng.random() < 0.6 else phrases) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "! "]) for _ in range(n))
    rows = [(prose(rng.randint(0, 120)), rng.choice(["en", "fr", None])) for _ in range(60)]
    return [*rows, *rows[:5], (prose(20_000), "en"), (None, "en"), ("", None), (" \t. \n", "de"), ("one", "es"), ("no breaks " * 500, "de")]


def test_equals_plain_counts(spark, texts):
    table = spark.createDataFrame([(t, lang, 1, "clash") for t, lang in texts], "text string, lang string, n int, phrase string")
    got = collocations.collocations(table.repartition(3), min_count=12, reported=25).collect()
    expected = plain_collocations(texts, 12, 25)
    assert len(expected) > 60
    assert sorted(map(tuple, got)) == expected


def test_blocks_do_not_change_counts(texts, monkeypatch):
    """Small blocks cut long texts at breaks, which must not change any count."""
    texts = [(t, lang or "und") for t, lang in texts if t is not None]
    batch = pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*texts)], names=["text", "lang"])

    everything = collocations.Common(np.full(collocations.BITS // 64, ~np.uint64(0)), np.array([collocations._phrase_hash("en", b"the")], np.uint64))

    def counts():
        found = Counter()
        for lengths, common in ((range(1, 2), None), (range(2, 6), everything)):
            for stripes in collocations._stripes(lengths, common)([batch]):
                for row in stripes.to_pylist():
                    for word, n in zip(row["next"].split(" "), row["n"], strict=True):
                        found[row["lang"], row["prefix"], row["cut"], word] += n
        return found

    whole = counts()
    monkeypatch.setattr(collocations, "BLOCK", 300)
    assert counts() == whole


def test_blocks_end_at_breaks(monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK", 4)
    data = np.frombuffer(b"ab cd ef gh.i\n\nj k,l\n", np.uint8)
    bounds = list(collocations._blocks(data))
    assert [bytes(data[a:b]) for a, b in bounds] == [b"ab cd ef gh.", b"i\n\n", b"j k,", b"l\n"]


def test_scores_pass_64_bits(spark, monkeypatch):
    """Counts made up so that the products need over 64 bits."""
    big = 3_000_000_000_000
    rows = [("en", None, "", 1, 9 * big), ("en", "a", "", 1, 2 * big), ("en", "b", "", 1, big + 1), ("en", "a b", "a", 2, big)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, prefix string, length int, n long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda docs, min_count: counts)
    assert [r.score for r in collocations.collocations(None).collect()] == [1000 * big * 9 * big // (2 * big * (big + 1))]


def test_empty_table(documents):
    assert collocations.collocations(documents([])).collect() == []
