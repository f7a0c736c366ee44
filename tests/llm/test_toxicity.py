"""Held-out accuracy on invented insults, and odd texts. All words are made up."""

import random
import zlib

from pyspark.sql import functions as F

from tripwright.llm import toxicity as t


def texts(rng, n, toxic):
    syllables = ["ba", "do", "ri", "mu", "ke", "lo", "sa", "ti"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    insult = lambda: "zorgub" + rng.choice(syllables) if rng.random() < 0.7 else "vlixen"
    for _ in range(n):
        body = [word() for _ in range(rng.randint(30, 200))]
        for _ in range(max(1, len(body) // 40) if toxic else 0):
            body.insert(rng.randrange(len(body)), insult())
        yield " ".join(body).capitalize() + "."


def fitted(spark, documents, rows, **sample):
    """A model of (text, toxic) rows, whose labels stand in a table of their own."""
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(rows)], "doc_id long, toxic int")
    return t.fit_toxicity(documents([text for text, _ in rows]), labels, **sample)


def test_held_out_accuracy_and_odd_texts(spark, documents, odd_texts):
    rng = random.Random(1)
    rows = [(x, c) for c, n in ((1, 80), (0, 500)) for x in texts(rng, n, c)]
    model = fitted(spark, documents, rows)
    fresh = [*texts(rng, 50, True), *texts(rng, 200, False)]
    scores = {r.doc_id: r.score for r in t.with_evidence(documents(fresh), "doc_id", model).collect()}
    assert sum(scores[i] >= 0.5 for i in range(50)) >= 47
    assert sum(scores[i] >= 0.5 for i in range(50, 250)) <= 3
    odd = t.with_evidence(documents(odd_texts).withColumn("score", F.lit("x")), "doc_id", model).collect()
    assert len(odd) == len(odd_texts) and all(0 <= r.score < 0.5 for r in odd)


def test_labels_of_one_class_or_none(spark, documents):
    for rows in ([], [("fine words", 0)], [(None, None), (None, 1)]):
        model = fitted(spark, documents, rows)
        assert t.with_evidence(documents(["x", None]), "doc_id", model).filter("score < 0.5").count() == 2


def test_sample_is_bounded_where_one_text_repeats(spark, documents, monkeypatch):
    rows = [("the same text", 0)] * 3000 + [("zorgub again", 1)] * 50
    sampled = []
    monkeypatch.setattr(t, "stored", lambda df, name: sampled.append(df) or df)
    fitted(spark, documents, rows, sample_rows=200)
    counts = {r.toxic: r["count"] for r in sampled[0].groupBy("toxic").count().collect()}
    assert counts[1] == 50 and 130 < counts[0] < 280


def test_registered_scores_leave_out_a_fifth(spark, documents, tmp_path):
    rng = random.Random(2)
    rows = [(x, c) for c, n in ((1, 60), (0, 200)) for x in texts(rng, n, c)]
    documents([text for text, _ in rows]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, c) for i, (_, c) in enumerate(rows)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = t.document_toxicity(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.held_out for r in got} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(rows))}
    assert all(r.predicted == (r.score >= 0.5) for r in got)
