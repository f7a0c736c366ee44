"""Writes tokenized documents to compact files and reads them back.

Token ids are packed by Simple-8b: each 64-bit word holds a selector and as
many ids as fit at one width, from 60 ids of one bit to one id of 60 bits. An
id beyond 60 bits is an escape, kept in full beside the words. Every run of
1024 ids starts a word of its own, whose place is kept, so runs are packed and
unpacked side by side and can be read alone.

The files are Parquet tables with one row per block of documents, in ascending
order of id; rows of equal id follow each other in the order of their texts'
hashes, and NULL ids come first. NULL texts count as empty: their only token is
the end id.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.llm.common import read_documents
from tripwright.session import run_folder

#: How many ids a word holds and the bits of each, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0])
ESCAPE = 14
RUN = 1024
#: Ids in a block, about; a longer document has a block of its own.
BLOCK = 1 << 20
#: Words whose ids a worker remembers.
REMEMBERED = 500_000
END = b"\0\0\0\0"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words for these ids (unsigned, 64 bits), each run's first word, and the escapes."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    need = np.searchsorted(np.uint64(1) << BITS[:ESCAPE].astype(np.uint64), ids, "right").astype(np.uint8)
    # Widest need within the next 1, 2, 4 ... ids; any window is two of these.
    widest = {1: np.append(need, np.full(64, 255, np.uint8))}
    for k in (1, 2, 4, 8, 16):
        widest[2 * k] = np.maximum(widest[k], np.append(widest[k][k:], np.full(k, 255, np.uint8)))
    left = RUN - np.arange(n) % RUN
    best = np.full(n, ESCAPE, np.uint8)
    for s in range(ESCAPE - 1, -1, -1):
        count = int(COUNTS[s])
        k = 1 << (count.bit_length() - 1)
        most = np.maximum(widest[k][:n], widest[k][count - k : count - k + n])
        best[(most <= s) & (left >= count)] = s
    at, firsts, selectors = np.arange(0, n, RUN), [], []
    ends = np.minimum(at + RUN, n)
    while len(at):  # all runs take one word more
        firsts.append(at)
        selectors.append(best[at])
        at = at + COUNTS[selectors[-1]]
        at, ends = at[at < ends], ends[at < ends]
    firsts, selectors = (np.concatenate(x) if x else np.zeros(0, int) for x in (firsts, selectors))
    order = np.argsort(firsts)
    firsts, selectors = firsts[order], selectors[order]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for s in range(ESCAPE):
        chosen = np.flatnonzero(selectors == s)
        for k in range(COUNTS[s]):
            words[chosen] |= ids[firsts[chosen] + k] << np.uint64(BITS[s] * k)
    return words, np.searchsorted(firsts, np.arange(0, n, RUN)), ids[firsts[selectors == ESCAPE]]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids that ``pack`` put into these words."""
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    stops = np.cumsum(COUNTS[selectors])
    ids = np.zeros(stops[-1] if len(stops) else 0, np.uint64)
    firsts = stops - COUNTS[selectors]
    for s in range(ESCAPE):
        chosen = np.flatnonzero(selectors == s)
        mask = np.uint64((1 << int(BITS[s])) - 1)
        for k in range(COUNTS[s]):
            ids[firsts[chosen] + k] = (words[chosen] >> np.uint64(BITS[s] * k)) & mask
    ids[firsts[selectors == ESCAPE]] = escapes
    return ids


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen before.

    Byte-level tokenizers split text by a fixed pattern before they merge. It
    always splits before a single space between two visible characters, around
    a single line feed between two, and between a letter and a mark such as a
    comma. Texts with other white space beside a space are encoded whole, and so
    are texts that spell a control token, which becomes that token.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.controls = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        shown = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # How the model writes the bytes of each letter.
        self.letters = {i: shown.pre_tokenize_str(chr(i))[0][0] for i in range(1, 0x250)}
        self.marks = lru_cache(maxsize=1000)(self.whole)
        self.spaced, self.bare = _KnownWords(self, " "), _KnownWords(self, "")

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        for text in texts:
            if len(self.spaced) + len(self.bare) > REMEMBERED:
                self.spaced.clear()
                self.bare.clear()
            if any(control in text for control in self.controls):
                yield self.whole(text)
                continue
            first, *rest = text.split(" ")
            try:
                yield self.bare[first] + b"".join(map(self.spaced.__getitem__, rest))
            except TypeError:  # a word without ids of its own
                yield self.whole(text)


class _KnownWords(dict):
    """Ids by word, for words with a space before them or without; None where the neighbours matter."""

    def __init__(self, encoder: WordEncoder, space: str):
        super().__init__()
        self.encoder, self.space = encoder, space

    def __missing__(self, word: str) -> bytes | None:
        if word.isalpha() and max(word) < "\u0250":
            shown = (self.space + word).translate(self.encoder.letters)
            ids = array("I", [t.id for t in self.encoder.tokenizer.model.tokenize(shown)]).tobytes()
            self[word] = ids
            return ids
        core = word.rstrip(".,;:!?|*%&$#")
        if core != word and core[-1:].isalpha():
            ids = self[word] = self[core] + self.encoder.marks(word[len(core) :])
            return ids
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        line, feed, after = word.partition("\n")
        if feed:
            parts = (self[line], self.encoder.marks("\n"), self.encoder.bare[after])
            return None if None in parts else b"".join(parts)
        ids = self[word] = self.encoder.whole(self.space + word)
        return ids


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder, kept between tasks."""
    return WordEncoder(path)


def _blocks(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def block(number: int, parts: list[int], docs: list, held: list[bytes]) -> pa.RecordBatch:
        words, runs, escapes = pack(np.frombuffer(b"".join(held), "<u4"))
        row = {"part": parts[0], "block": number, "doc_ids": docs, "lengths": [len(x) // 4 for x in held], "runs": runs.tolist(), "escapes": escapes.tolist(), "words": words.astype("<u8").tobytes()}
        schema = pa.schema({"part": pa.int32(), "block": pa.int32(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "runs": pa.list_(pa.int32()), "escapes": pa.list_(pa.int64()), "words": pa.binary()})
        return pa.RecordBatch.from_pylist([row], schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, size, docs, held, parts = word_encoder(path), 0, 0, [], [], []
        for batch in batches:
            parts = parts or batch["part"][:1].to_pylist()
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                texts = [t or "" for t in some["text"].to_pylist()]
                for doc, ids in zip(some["doc_id"].to_pylist(), encoder.encode(texts)):
                    docs.append(doc)
                    held.append(ids + END)
                    size += len(held[-1]) // 4
                    if size >= BLOCK:
                        yield block(number, parts, docs, held)
                        number, size, docs, held = number + 1, 0, [], []
        if docs:
            yield block(number, parts, docs, held)

    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Tokenizes each document, appends the end id 0 and writes all ids to files under ``path``."""
    keys = ["doc_id", F.xxhash64("text"), F.monotonically_increasing_id()]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranged = rows.select("*", *[k.alias(f"_{i}") for i, k in enumerate(keys[1:])]).repartitionByRange("doc_id", "_0", "_1")
    placed = ranged.sortWithinPartitions("doc_id", "_0", "_1").select(F.spark_partition_id().alias("part"), "doc_id", "text")
    schema = "part int, block int, doc_ids array<long>, lengths array<long>, runs array<int>, escapes array<long>, words binary"
    placed.mapInArrow(_blocks(tokenizer), schema).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(np.frombuffer(row["words"], "<u8"), np.array(row["escapes"], np.uint64)).astype("<u4")
            stops = np.cumsum(row["lengths"])
            starts = stops - row["lengths"]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "start": pa.array(starts + row["before"], pa.int64()),
                "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary()),
            })


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Each document's id, the count of ids before it, and its ids as little-endian 32-bit numbers."""
    blocks = spark.read.parquet(path)
    n_ids = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    sizes = blocks.select("part", "block", n_ids.alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(Window.orderBy("part")).alias("earlier"))
    inside = sizes.withColumn("inside", before(Window.partitionBy("part").orderBy("block"))).drop("n")
    starts = inside.join(parts, "part").select("part", "block", (F.col("earlier") + F.col("inside")).alias("before"))
    held = blocks.select("part", "block", "doc_ids", "lengths", "escapes", "words").join(starts, ["part", "block"])
    return held.drop("part", "block").mapInArrow(_documents, "doc_id long, start long, ids binary")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents of a data folder as token files, and reports each one as read back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = run_folder(spark, "tokens")
    write_tokens(read_documents(spark, data_dir), path, tokenizer)
    read = read_tokens(spark, path)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
