"""Identifies languages word by word, with a backoff to character n-grams.

A word seen in training scores by its log frequency in each language. Any other
word is judged by the longest of its character n-grams that training knows: by
groups of four characters if any of them is known, else of three, two or one.
A text's language has the highest sum, the first in alphabetical order of those
that tie; the score is its share of the likelihood.

Texts that are NULL or hold no letter are ``und``, with score 0. Repeated rows
are judged alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.common import read_documents

#: Labelled texts of each language (about) that the classifier is fitted on. It knows all of their words.
SAMPLE_ROWS = 3000
LONGEST = 4
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Frequencies:
    """Log frequencies by language, one row for each known word or n-gram."""

    places: dict[str, int]
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    words: Frequencies
    #: N-grams of one character, of two and so on.
    grams: list[Frequencies]

    def word_scores(self, word: str) -> np.ndarray:
        """The word's log frequency in each language."""
        if word in self.words.places:
            return self.words.values[self.words.places[word]]
        marked = f"^{word}$"
        for n in range(LONGEST, 0, -1):
            grams = self.grams[n - 1]
            known = [p for i in range(len(marked) - n + 1) if (p := grams.places.get(marked[i : i + n])) is not None]
            if known:
                return grams.values[known].mean(axis=0)
        return np.zeros(len(self.languages))


def _frequencies(counted: pa.Table, languages: list[str]) -> Frequencies:
    places: dict[str, int] = {}
    rows = [places.setdefault(piece, len(places)) for piece in counted["piece"].to_pylist()]
    counts = np.zeros((len(places), len(languages)))
    counts[rows, np.searchsorted(languages, counted["lang"].to_pylist())] = counted["n"].to_numpy()
    return Frequencies(places, np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * max(1, len(places)))).astype(np.float32))


def _pieces(word: Column, count: Column) -> Column:
    """A word with its count, and its n-grams once each, so that common words don't drown the rest."""
    marked = F.concat(F.lit("^"), word, F.lit("$"))
    piece = lambda size, text, n: F.struct(size.alias("size"), text.alias("piece"), n.cast("long").alias("n"))
    starts = lambda n: F.sequence(F.lit(1), F.length(marked) - n + 1)
    sizes = F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.length(marked)))
    grams = F.transform(sizes, lambda n: F.transform(starts(n), lambda i: piece(n, F.substring(marked, i, n), F.lit(1))))
    return F.concat(F.array(piece(F.lit(0), word, count)), F.flatten(grams))


def fit_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fits the model to a bounded sample of the texts of each ``lang``."""
    labelled = labelled.filter("lang is not null and text is not null").select("lang", "text")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes) or ["und"]
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample_rows / sizes.get(lang, 1)))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    spelt = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word")
    counted = labelled.filter(draw < shares[F.col("lang")]).select("lang", spelt).groupBy("word", "lang").count()
    pieces = counted.select("lang", F.inline(_pieces(F.col("word"), F.col("count"))))
    table = pieces.groupBy("size", "piece", "lang").agg(F.sum("n").alias("n")).toArrow()
    by_size = [_frequencies(table.filter(pc.equal(table["size"], size)), languages) for size in range(LONGEST + 1)]
    return LanguageModel(languages, by_size[0], by_size[1:])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each document's id, language and score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        table = np.zeros((1 << 19, len(model.languages)), np.float32)
        for batch in batches:
            sums = np.zeros((batch.num_rows, len(model.languages)))
            for i, text in enumerate(batch["text"].to_pylist()):
                words = WORD.findall((text or "").lower())
                new = set(words).difference(known)
                if len(known) + len(new) > len(table):
                    known, new = {}, set(words)
                    table = table if len(new) <= len(table) else np.zeros((2 * len(new), len(model.languages)), np.float32)
                for word in new:
                    table[len(known)] = model.word_scores(word)
                    known[word] = len(known)
                if words:
                    sums[i] = table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(axis=0, dtype=float)
            best = sums.argmax(axis=1)
            score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([model.languages[b] for b in best]), pa.array(score), batch["letters"]], names=["doc_id", "lang_pred", "score", "letters"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", letters)
    found = rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, letters boolean")
    is_known = lambda value, other: F.when(F.col("letters"), F.col(value)).otherwise(other).alias(value)
    return found.select("doc_id", is_known("lang_pred", "und"), is_known("score", 0.0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document of a data folder, learned from three quarters of them."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify(docs, fit_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
