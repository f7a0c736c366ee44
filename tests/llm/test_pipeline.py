"""The whole pipeline on a small table. Texts and the credential are made up."""

import random

import corpus_pipeline
from tripwright.llm.near_duplicates import group_documents


def test_stages_take_effect(spark, documents, tmp_path):
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(80))
    shared = text()
    secret = "password = hunter2hunter2"
    rows = [text() for _ in range(40)] + [shared] * 5 + ["short", None, f"{text()} {secret} end"]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    docs, sizes = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns, name
        docs = after
        sizes.append(docs.count())
    assert sizes[:3] == [46, 42, 42]
    assert docs.filter("text like '%hunter2%'").count() == 0
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == sizes[3]
    assert result.filter("not intact").count() == 0


def test_texts_that_are_only_alike_in_word_pairs_both_stay(spark, documents, tmp_path):
    text = [f"w{i}" for i in range(200)]
    edited = [f"new{i}" if i % 30 == 15 else w for i, w in enumerate(text)]
    # 87% of the word pairs are common, but only 70% of the runs of five words.
    docs = documents([" ".join(text), " ".join(edited), " ".join([*text, "end"])])
    assert {r.component_id for r in group_documents(docs)[1].collect()} == {0}
    kept = corpus_pipeline.unique_documents(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_empty_table(spark, documents, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
