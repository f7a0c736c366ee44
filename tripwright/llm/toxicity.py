"""Scores texts for toxicity with class-conditional Kneser-Ney models.

Two models spell words letter by letter, one learned from toxic texts and one
from ordinary ones. The chance of a letter after the letters before it comes
from the class's own counts less a discount; what the discount frees goes to a
backoff that both classes share. Rare words thus look alike to both models,
while known stems of toxic words are told apart whatever their ending.

A text's evidence is how far its words' log-likelihood ratios rise above
chance, per word. A logistic curve, fitted on labelled texts that the models
haven't seen, turns it into a score from 0 to 1. Texts without words get the
score of no evidence. Repeated rows get equal scores.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.common import read_documents, stored

#: Labelled texts of each class (about) that the classifier is fitted on.
SAMPLE_ROWS = 1500
PARTS = 4
DISCOUNT = 0.75
#: Log-likelihood ratios up to this are chance.
CHANCE = 2.0
#: Stems seen less often in toxic texts say nothing about a class.
LEAST_SEEN = 3
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    stems: dict[str, tuple[float, float]]  # log-likelihood ratio so far, and of any unseen next letter
    slope: float
    offset: float

    def evidence(self, text: str, known: dict[str, float]) -> float:
        words = WORD.findall(text.lower())
        for word in set(words).difference(known):
            spelt = f"{word} "
            end = next((n for n in range(len(spelt), 0, -1) if spelt[:n] in self.stems), 0)
            ratio, unseen = self.stems[spelt[:end]]
            known[word] = max(0.0, ratio + (unseen if end < len(spelt) else 0.0) - CHANCE)
        return sum(map(known.__getitem__, words)) / max(1, len(words))

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * _scaled(evidence) + self.offset))))


def _scaled(evidence: float) -> float:
    return math.log(evidence + 1e-3)


def stem_ratios(counts: list[tuple[str, int, int]]) -> dict[str, tuple[float, float]]:
    """The models' log-likelihood ratios by stem, from words with their toxic and ordinary counts."""
    follow: dict[str, dict[str, list[int]]] = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    endings: dict[str, Counter] = defaultdict(Counter)
    for word, toxic, ordinary in counts:
        spelt = f"{word} "
        for i, letter in enumerate(spelt):
            seen = follow[spelt[:i]][letter]
            if seen == [0, 0]:  # the shared backoff counts in how many stems a letter follows two others
                endings[spelt[max(0, i - 2) : i]][letter] += 1
            seen[0] += toxic
            seen[1] += ordinary
    totals = {pair: sum(letters.values()) for pair, letters in endings.items()}
    ratios = {"": (0.0, 0.0)}

    def chance(count: int, total: int, kinds: int, backoff: float) -> float:
        return (max(count - DISCOUNT, 0) + DISCOUNT * kinds * backoff) / total if total else backoff

    stems = [""]
    while stems:
        stem = stems.pop()
        letters = follow[stem]
        total = [sum(c[k] for c in letters.values()) for k in (0, 1)]
        kinds = [sum(c[k] > 0 for c in letters.values()) for k in (0, 1)]
        freed = [DISCOUNT * n / t if t else 1.0 for n, t in zip(kinds, total)]
        so_far = ratios[stem][0]
        ratios[stem] = so_far, math.log(freed[0] / freed[1])
        for letter, seen in letters.items():
            if seen[0] >= LEAST_SEEN:
                lower = endings[stem[-2:]][letter] / totals[stem[-2:]]
                shared = chance(sum(seen), sum(total), len(letters), lower)
                toxic, ordinary = (chance(seen[k], total[k], kinds[k], shared) for k in (0, 1))
                ratios[stem + letter] = so_far + math.log(toxic / ordinary), 0.0
                stems.append(stem + letter)
    return ratios


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fits the model to the texts of ``docs`` whose id has a ``toxic`` label of 0 or 1.

    About ``sample_rows`` ids of each class are drawn from the labels, and only their
    texts are fetched. The curve is fitted on evidence that each part of the sample
    gets from models of the other parts.
    """
    labels = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = {r.toxic: min(1.0, sample_rows / r["count"]) for r in labels.groupBy("toxic").count().collect()}
    if len(share) < 2:
        return ToxicityModel({"": (0.0, 0.0)}, 1.0, -3.0)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    drawn = labels.filter(draw < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))
    part = F.pmod(F.xxhash64("text", F.lit("part")), F.lit(PARTS)).alias("part")
    # The sample bounds the ids that are broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").filter("text is not null").select("toxic", "text", part)
    sample = stored(sample, "labelled")
    spelt = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word")
    seen = lambda k, label: F.count_if((F.col("part") == k) & (F.col("toxic") == label))
    counts = sample.select("toxic", "part", spelt).groupBy("word").agg(*[seen(k, c).alias(f"{k}_{c}") for k in range(PARTS) for c in (1, 0)])
    table = counts.toArrow()
    words, by_part = table["word"].to_pylist(), np.array([c.to_numpy() for c in table.columns[1:]]).reshape(PARTS, 2, -1)

    def stems(parts: np.ndarray) -> dict[str, tuple[float, float]]:
        toxic, ordinary = parts.sum(axis=0)
        return stem_ratios([(w, t, o) for w, t, o in zip(words, toxic.tolist(), ordinary.tolist()) if t or o])

    fresh = []
    for k in range(PARTS):
        others = ToxicityModel(stems(np.delete(by_part, k, axis=0)), 1.0, 0.0)
        fresh += with_evidence(sample.filter(F.col("part") == k), "toxic", others).collect()
    x = np.array([[_scaled(r.evidence), 1.0] for r in fresh]).reshape(-1, 2)
    y = np.array([r.toxic for r in fresh], float)
    # Each class counts as in the whole table, not as in the sample.
    weight = np.where(y == 1, 1 / share[1], 1 / share[0])
    line = np.array([1.0, 0.0])
    loss = lambda line: (weight * np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ line))).sum() + 0.05 * line @ line
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (weight * (y - p)) - 0.1 * line)
        while loss(line + step) > loss(line) and abs(step).max() > 1e-9:
            step /= 2
        line += step
    return ToxicityModel(stems(by_part), *map(float, line))


def with_evidence(docs: DataFrame, key: str, model: ToxicityModel) -> DataFrame:
    """The key, evidence and score of each text."""
    kind = dict(docs.dtypes)[key]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            if len(known) > 500_000:
                known.clear()
            evidence = [shared.value.evidence(t or "", known) for t in batch["text"].to_pylist()]
            scores = [shared.value.score(e) for e in evidence]
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(evidence, pa.float64()), pa.array(scores, pa.float64())], names=[key, "evidence", "score"])

    return docs.select(key, "text").mapInArrow(score, f"{key} {kind}, evidence double, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents of a data folder, learning from four fifths of the labelled ones."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic").filter(~held_out)
    scored = with_evidence(docs, "doc_id", fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
