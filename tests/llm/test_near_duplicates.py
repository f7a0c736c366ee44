"""Groups against all pairs compared by brute force. Texts are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tripwright.llm import near_duplicates as n


def shingle_set(text, width):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(*(w[i:] for i in range(width)))) or ({tuple(w)} if w else set())


def brute_force(rows, width):
    sets, root = [shingle_set(r[1], width) for r in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and sets[j] and 100 * common >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    return [find(i) for i in range(len(rows))], sets


def corpus():
    """Chains of edited copies, whose ends may differ by more than the bound, and texts with a common passage."""
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(3000)] + ["Über", "THE", "the"]
    texts = []
    for size in [1, 2, 3, 5, 9, 40] * 6:
        text = rng.choices(vocabulary, k=rng.randint(12, 400))
        for _ in range(size):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(max(1, len(text) // rng.choice([15, 40]))):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    # One passage brings many texts into common buckets, though only pairs of them are similar.
    passage = rng.choices(vocabulary, k=120)
    for _ in range(60):
        text = passage + rng.choices(vocabulary, k=22)
        texts += [" ".join(text), " ".join([*text, "end"])]
    return texts


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(documents, odd_texts, width):
    rows = [(i, t, "en", "web", 0) for i, t in enumerate([*odd_texts, *corpus()])]
    root, sets = brute_force(rows, width)
    smallest = {}
    for i, r in enumerate(root):
        smallest[r] = min(smallest.get(r, i), i)
    _, groups = n.group_documents(documents(rows), width)
    got = {r.doc_id: r for r in groups.collect()}
    assert len(got) == len(rows)
    for i, r in enumerate(root):
        assert (got[i].n_shingles, got[i].component_id) == (len(sets[i]), smallest[r])


def test_pairs_at_the_bound_are_linked_where_their_minima_differ_much(documents):
    texts = []
    # By chance 52 to 54 of these pairs' 224 minima look different; 34 would be usual.
    for k in (1328, 1993, 3992, 4409):
        text = [f"w{k}x{i}" for i in range(91)]
        edited = [f"new{i}" if i % 18 == 9 else w for i, w in enumerate(text)]
        texts += [" ".join(text), " ".join(edited)]
    _, groups = n.group_documents(documents(texts))
    assert {r.doc_id: r.component_id for r in groups.collect()} == {i: i - i % 2 for i in range(len(texts))}


def test_one_row_of_each_group_stays_also_where_ids_repeat(documents):
    text = "one two three four five six seven eight nine ten"
    rows = [(4, text, "en", "web", 1)] * 3 + [(None, text.upper(), None, None, None), (4, "other words", None, None, 0), (None, None, None, None, None), (None, "", None, None, None)]
    docs = documents(rows).withColumns({"row": F.lit(7), "doc": F.lit(8)})
    kept = n.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (0, ""), (4, text), (4, "other words")]
    assert n.without_near_duplicates(documents([])).count() == 0


def test_rows_are_chosen_without_moving_their_texts(spark):
    numbers = [*range(200), *range(1 << 33, (1 << 33) + 70)]
    wanted = [0, 62, 63, 64, 127, 199, 1 << 33, (1 << 33) + 63]
    rows = spark.createDataFrame([(i, f"text {i}") for i in numbers], "row long, text string")
    chosen = spark.createDataFrame([(i,) for i in [*wanted, 63, 64]], "row long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # As with so many rows that Spark would not send their plain numbers to every task.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        held = n.chosen_rows(rows, chosen)
        assert sorted(map(tuple, held.collect())) == [(i, f"text {i}") for i in wanted]
        kept = n.without_near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
        for df in (held, kept):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
