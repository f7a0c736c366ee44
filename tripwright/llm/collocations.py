"""Mines collocations: phrases of 2 to 5 words that occur together more often than their parts suggest.

The counts form stripes: each prefix keys a counter of the words that follow it, the
empty prefix one of all words. Tasks fill the stripes of their own texts, which then
meet by prefix and are added up elementwise. Stripes of very common prefixes are cut
by next word, so that none has to fit into one task. One table of stripes then gives
all that is needed: how often each phrase occurs, each language's total, and how often
a phrase's best extension occurs.

A phrase is only as common as its parts. So words are counted first, then pairs of
common words, then longer phrases made of common pairs. What is common is passed on
as a bit table of fixed size. A phrase that shares its bit with a common one is
counted in vain, but none is missed.

Phrases don't cross punctuation or line ends. A-Z count as lower case. Each language
is mined by itself; texts without one count as ``und``. NULL, empty and blank texts
add nothing, repeated rows count each time, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.llm.common import read_documents, stored
from tripwright.llm.shingles import BASE, LOWER, mixed

LONGEST = 5
MIN_COUNT = 100
REPORTED = 2000
NO_LANGUAGE = "und"
#: Bytes of text whose stripes a task fills at a time.
BLOCK = 1 << 23
#: Bits of the table of common phrases.
BITS = 1 << 26
#: A prefix that starts one in so many phrases has its stripe cut into so many parts.
HEAVY, CUTS = 1000, 256

WORD, GAP, BREAK = 0, 1, 2
KINDS = np.full(256, WORD, np.uint8)
KINDS[[0x20, 0x09]] = GAP
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK

#: The next words of a stripe are joined by spaces. An empty one counts all words of the language.
STRIPES = "lang string, prefix string, cut int, next string, n array<int>"


class Common(NamedTuple):
    """Hashes of what is common: a bit for each, and in full those of very common prefixes."""

    bits: np.ndarray
    heavy: np.ndarray


def _blocks(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of blocks that end at a break, as ``data`` itself does."""
    start = 0
    while start < len(data):
        stop = min(start + BLOCK, len(data))
        breaks = np.flatnonzero(KINDS[data[start:stop]] == BREAK)
        while not len(breaks):
            breaks = stop - start + np.flatnonzero(KINDS[data[stop : stop + BLOCK]] == BREAK)
            stop += BLOCK
        yield start, start + int(breaks[-1]) + 1
        start += int(breaks[-1]) + 1


def _numbered(keys: np.ndarray) -> tuple[int, np.ndarray]:
    """How many different keys there are, and the number of each."""
    encoded = pa.array(keys).dictionary_encode()
    return len(encoded.dictionary), encoded.indices.to_numpy()


def _word_hash(lang: str, word: bytes) -> int:
    return xxhash.xxh64_intdigest(lang.encode() + b"\t" + word)


def _longer(prefixes: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mixed(prefixes * BASE + words)


def _phrase_hash(lang: str, phrase: bytes) -> int:
    """The hash of a word or of a pair of words."""
    words = np.array([[_word_hash(lang, w)] for w in phrase.split(b" ")], np.uint64)
    return int((words[0] if len(words) == 1 else _longer(words[0], words[1]))[0])


def _has_bit(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(BITS - 1)
    return bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1


def _text(values: pa.Array) -> pa.Array:
    return values.cast(pa.large_string()).cast(pa.string())


def _fill(data: np.ndarray, ends: np.ndarray, langs: list[str], lengths: range, common: Common | None) -> Iterator[pa.RecordBatch]:
    """The stripes of a block of texts, for phrases of the given ``lengths``.

    ``ends`` says where each text ends, ``langs`` its language.
    """
    kinds = KINDS[data]
    inside = np.concatenate([[False], kinds == WORD])
    starts, stops = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    if not len(starts):
        return
    offsets = np.concatenate([[0], np.cumsum(stops - starts)])
    letters = LOWER[data[inside[1:]]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    vocabulary, word = words.dictionary, words.indices.to_numpy().astype(np.int64)
    piece = np.searchsorted(np.flatnonzero(kinds == BREAK), starts)
    names, named = np.unique(np.array(langs, object), return_inverse=True)
    lang = named[np.searchsorted(ends, starts, "right")]
    count, own = _numbered(lang * len(vocabulary) + word)
    some = np.zeros(count, np.int64)
    some[own] = np.arange(len(word))
    spelled = vocabulary.take(pa.array(word[some])).to_pylist()
    hashes = np.array([_word_hash(names[i], w) for i, w in zip(lang[some], spelled)], np.uint64)[own]

    def stripes(length: int, prefix: np.ndarray, number: np.ndarray, count: int, at: np.ndarray, heavy: np.ndarray) -> pa.RecordBatch:
        """``number`` says which of ``count`` phrases starts ``at`` a place, ``prefix`` which prefix it has."""
        some, times = np.zeros(count, np.int64), np.bincount(number, minlength=count)
        some[number] = np.arange(len(at))
        last = at[some] + length - 1
        cut = np.where(heavy[some], hashes[last] % np.uint64(CUTS), 0).astype(np.int64)
        key = prefix[some] * CUTS + cut
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        bounds = pa.array(np.append(first, count).astype(np.int32))
        start = at[some[order[first]]]
        following = pc.binary_join(pa.ListArray.from_arrays(bounds, vocabulary.take(pa.array(word[last[order]]))), pa.scalar(b" ", pa.large_binary()))
        parts = [vocabulary.take(pa.array(word[start + i])) for i in range(length - 1)]
        texts = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())) if parts else pa.array([b""] * len(first), pa.large_binary())
        times = pa.ListArray.from_arrays(bounds, pa.array(times[order].astype(np.int32)))
        columns = [pa.array(names[lang[start]], pa.string()), _text(texts), pa.array(cut[order[first]].astype(np.int32)), _text(following), times]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "prefix", "cut", "next", "n"])

    everywhere = np.arange(len(word))
    if common is None:
        yield stripes(1, lang, own, count, everywhere, np.ones(len(word), bool))
        totals = np.bincount(lang, minlength=len(names))
        columns = [pa.array(names, pa.string()), pa.array([""] * len(names)), pa.array([-1] * len(names), pa.int32()), pa.array([""] * len(names)), pa.array([[n] for n in totals], pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "prefix", "cut", "next", "n"])
        return
    # Phrases to count start where all words, or all pairs of words, up to their end are common.
    step = lengths[0] - 1
    starting = hashes if step == 1 else np.append(_longer(hashes[:-1], hashes[1:]), hashes[-1:])
    passed, heavy = _has_bit(common.bits, starting), np.isin(starting, common.heavy)
    at, number = everywhere, own.astype(np.int64)
    for length in range(2, lengths[-1] + 1):
        within = at + length - 1 < len(word)
        at, number = at[within], number[within]
        together = piece[at] == piece[at + length - 1]
        if length > step:
            together &= passed[at] & passed[at + length - step]
        at, prefix = at[together], number[together]
        if not len(at):
            return
        count, number = _numbered(prefix * len(vocabulary) + word[at + length - 1])
        number = number.astype(np.int64)
        if length in lengths:
            yield stripes(length, prefix, number, count, at, heavy[at])


def _stripes(lengths: range, common: Common | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            # Each text ends with a break of its own.
            texts = pc.binary_join_element_wise(batch["text"].cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary()))
            ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset + 1 : texts.offset + len(texts) + 1]
            data, langs = np.frombuffer(texts.buffers()[2], np.uint8)[: ends[-1]], batch["lang"].to_pylist()
            for start, stop in _blocks(data):
                first, last = np.searchsorted(ends, [start, stop - 1], "right")
                yield from _fill(data[start:stop], ends[first : last + 1] - start, langs[first : last + 1], lengths, common)

    return run


def _common_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        phrases = zip(batch["lang"].to_pylist(), batch["phrase"].cast(pa.binary()).to_pylist())
        places = np.array([_phrase_hash(*p) & (BITS - 1) for p in phrases], np.uint64)
        bits = (np.uint64(1) << (places & np.uint64(63))).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array((places >> np.uint64(6)).view(np.int64)), pa.array(bits)], names=["place", "bits"])


def _common(counts: DataFrame, total: int) -> Common:
    """What is common among counted words or pairs (lang, phrase, n) of a corpus of ``total`` words."""
    bits = counts.select("lang", "phrase").mapInArrow(_common_bits, "place long, bits long")
    found = bits.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(BITS // 64, np.int64)
    table[found["place"].to_numpy()] = found["bits"].to_numpy()
    # No more than HEAVY words or pairs can be so common.
    heavy = counts.filter(F.col("n") * HEAVY >= total).select("lang", "phrase").collect()
    return Common(table.view(np.uint64), np.array([_phrase_hash(r.lang, r.phrase.encode()) for r in heavy], np.uint64))


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """The merged stripes: lang, phrase, its prefix, length and count ``n``.

    Phrases of up to 5 words with ``min_count`` occurrences or more are held, and a
    row for each language with the phrase NULL and the count of all its words.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )

    def merged(lengths: range, common: Common | None, name: str) -> DataFrame:
        filled = texts.mapInArrow(_stripes(lengths, common), STRIPES).repartition("lang", "prefix", "cut")
        entries = filled.withColumn("next", F.split("next", " ")).select("lang", "prefix", "cut", F.inline(F.arrays_zip("next", "n")))
        # Grouped within the stripes' own tasks, without a further shuffle.
        counts = entries.groupBy("lang", "prefix", "cut", "next").agg(F.sum("n").alias("n")).filter((F.col("n") >= min_count) | (F.col("next") == ""))
        phrase = F.when(F.col("prefix") != "", F.concat_ws(" ", "prefix", "next")).when(F.col("next") != "", F.col("next"))
        return stored(counts.select("lang", phrase.alias("phrase"), "prefix", F.size(F.split(phrase, " ")).alias("length"), "n"), name)

    words = merged(range(1, 2), None, "words")
    total = words.filter("phrase is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    pairs = merged(range(2, 3), _common(words.filter("phrase is not null"), total), "pairs")
    return words.unionByName(pairs).unionByName(merged(range(3, LONGEST + 1), _common(pairs, total), "phrases"))


def _words_of(phrase: str, count: Column) -> Column:
    """The first words of a phrase, or the last ones where ``count`` is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), count)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, reported: int = REPORTED) -> DataFrame:
    """The ``reported`` highest-scoring phrases of each language.

    A phrase's score is floor(1000 a n / (l r)) for its count ``a``, the language's
    words ``n`` and the counts ``l`` and ``r`` of the two parts of that cut that gives
    the lowest score. A phrase is left out when one that holds it is as common.
    """
    counts = phrase_counts(docs, min_count)
    totals = counts.filter("phrase is null").select("lang", F.col("n").alias("total"))
    phrases = counts.filter("phrase is not null")
    # An extension by more words is no more common than the one by a single word within it.
    shorter = F.explode(F.array("prefix", _words_of("phrase", 1 - F.col("length"))))
    extended = phrases.filter("length > 2").select("lang", shorter.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("extended"))
    candidates = phrases.filter("length > 1").join(extended, ["lang", "phrase"], "left").filter("extended is null or extended < n")

    cut = F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "length", cut)
    cuts = cuts.withColumn("left", _words_of("phrase", F.col("k"))).withColumn("right", _words_of("phrase", F.col("k") - F.col("length")))
    count_of = lambda side, name: phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    scored = cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"]).join(F.broadcast(totals), "lang")
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    scored = scored.withColumn("above", F.lit(1000).cast("decimal(4,0)") * whole("a") * whole("total")).withColumn("below", whole("l") * whole("r"))
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r", F.col("total").alias("n"))).alias("cut")
    best = scored.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.*")
    ranked = best
    # Parts of a language are ranked first, so that one task gets no more than their best.
    for keys in (["lang", F.pmod(F.hash("phrase"), F.lit(CUTS))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase"))
        ranked = ranked.withColumn("rank", rank).filter(F.col("rank") <= reported)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language of a data folder's documents."""
    return collocations(read_documents(spark, data_dir))
