"""Held-out accuracy on small samples of invented languages, and odd texts."""

import math
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from tripwright.llm import language_id as g

SYLLABLES = {"aa": ["ka", "lo", "mi", "nu", "pe"], "bb": ["schu", "gen", "lo", "ver", "tik"], "cc": ["éa", "oi", "mi", "ñu", "pe"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_odd_texts(documents, odd_texts):
    rng = random.Random(1)
    row = lambda i, lang, n: (i, text(rng, lang, n), lang, "web", 0)
    model = g.fit_languages(documents([row(i, lang, 60) for i in range(60) for lang in SYLLABLES] + [(1, None, "aa", None, None), (2, "x", None, None, None)]))
    fresh = [row(i, rng.choice(list(SYLLABLES)), rng.randint(4, 30)) for i in range(300)]
    found = {r.doc_id: r for r in g.identify(documents(fresh), model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang, _, _ in fresh) >= 294
    odd = {r.doc_id: r for r in g.identify(documents([*odd_texts, "12 _ ½ !"]).withColumn("letters", F.lit(1)), model).collect()}
    assert len(odd) == len(odd_texts) + 1
    assert [odd[i].lang_pred for i in (0, 1, 2, len(odd_texts))] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in odd.values())


def test_no_labels(documents):
    model = g.fit_languages(documents([]))
    assert g.identify(documents(["x"]), model).count() == 1
    assert g.identify(documents([]), model).count() == 0


def test_model_counts_all_words_of_its_sample(documents):
    """Frequencies against ones counted by hand, short words included."""
    texts = [(0, "ab ab c", "aa", None, None), (1, "ab dé", "bb", None, None)]
    model = g.fit_languages(documents(texts))
    assert model.languages == ["aa", "bb"] and set(model.words.places) == {"ab", "c", "dé"}
    expected = [math.log((2 + 0.1) / (3 + 0.3)), math.log((1 + 0.1) / (2 + 0.3))]
    assert np.allclose(model.word_scores("ab"), expected, atol=1e-5)
    assert [set(grams.places) for grams in model.grams[2:]] == [{"^ab", "ab$", "^c$", "^dé", "dé$"}, {"^ab$", "^dé$"}]
    # Unseen: its longest known n-grams are "^c" of two characters, which only the first language has.
    unseen = model.word_scores("cz")
    assert np.allclose(unseen, [math.log(1.1 / (5 + 0.1 * 8)), math.log(0.1 / (6 + 0.1 * 8))], atol=1e-5)


def test_registered_columns_and_held_out_rows(spark, documents, tmp_path):
    rng = random.Random(2)
    rows = [(i, text(rng, lang, 30), lang, None, None) for i, lang in enumerate(list(SYLLABLES) * 40)]
    documents([*rows, (500, None, "aa", None, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    found = g.document_languages(spark, str(tmp_path))
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == 121 and got[500].lang_pred == "und"
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in got.items())
    assert sum(got[i].lang_pred == lang for i, _, lang, _, _ in rows) >= 118
