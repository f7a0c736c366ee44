"""Counts against a plain recount, and the cascade against its rules one by one. Texts are made up."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tripwright.llm import quality_rules as q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def recount(text):
    text = text or ""
    w = WORD.findall(text)
    windows = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
    covered = {i + k for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def repeated():
    line = "we went down to the old river and sat there"
    return [f"{line}\n{line}\nother words follow here\n{line}", "x " * 50, "a b c d e f g h " * 3 + "z", "* | <b> $5 & more\n\n", line]


def test_counts_match_a_plain_recount(documents, odd_texts):
    texts = [*odd_texts, *repeated()]
    rows = q.judge_documents(documents(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = recount(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_kept_documents_are_those_no_rule_rejects(documents, odd_texts):
    docs = documents([*odd_texts, *repeated()])
    signal = lambda name: q.SIGNALS[name](F.coalesce("text", F.lit("")), q.words(F.col("text")), q._word_hashes(q.words(F.col("text"))))
    plain = docs
    for rule in q.RULES.values():
        plain = plain.filter(~rule(signal))
    kept = q.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in plain.collect()) != []
    report = q.judge_documents(docs).filter("kept")
    assert report.count() == kept.count()


def test_empty_table_and_clashing_columns(documents):
    assert q.judge_documents(documents([])).count() == 0
    docs = documents(["plain words of a text " + " ".join(c * 4 for c in "abcdefghijklmnopqrstuv")]).withColumns({"_words": F.lit(1), "kept": F.lit("k"), "w": F.lit(2)})
    assert q.keep_good(docs).first().asDict()["_words"] == 1
    assert q.judge_documents(docs).columns[-1] == "kept"
