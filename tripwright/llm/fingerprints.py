"""Groups documents whose SimHash fingerprints nearly agree, found with BK-trees.

A fingerprint has 64 bits. Each bit is 1 if it is set in over half of the hashes
of the text's runs of three words, repeats included. Two documents are linked when
their fingerprints differ in 3 bits or fewer; the groups are the connected
components of these links.

1. Documents with equal fingerprints become one node, so copies cost nothing more.
2. The bits are cut into five blocks. Fingerprints that differ in 3 bits agree in
   two blocks at least, so those agreeing in two given blocks form a shard, and
   every link lies within one.
3. Each shard becomes a BK-tree, in which children hang on edges named after their
   distance to the parent. A search for all within 3 bits of a fingerprint at
   distance d from a node follows only its edges d - 3 to d + 3.
4. A shard beyond a size that a task should hold is cut into parts with a tree
   each. Links within parts join most of such a shard into one component. Only the
   fingerprints outside that component are then searched for in all its trees, so
   the work does not grow with the square of a large family of near copies.

A text of one or two words counts as one run. NULL, empty and blank texts have the
fingerprint zero, which is linked like any other. Each row is a document of its own,
also where ids repeat or are NULL. A group is named after its smallest id; NULL ids
name none. An empty table gives no rows, and other columns aren't read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.common import read_documents, stored
from tripwright.llm.near_duplicates import components

RUN, SEED = 3, 42
#: Fingerprints are linked when so many bits differ at most.
RADIUS = 3
#: First bit and width of each block.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Fingerprints that one tree holds.
PART = 4096
#: Hashes whose bits are counted at a time.
COUNTED = 1 << 16


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a text in UTF-8, A-Z counting as lower case."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(RUN, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, stops = (ends - lengths)[: len(words) - width + 1], ends[width - 1 :]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), COUNTED):
        runs = zip(starts[i : i + COUNTED].tolist(), stops[i : i + COUNTED].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in runs], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [fingerprint(text.as_py()) for text in batch["text"].cast(pa.large_binary())]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes, pa.int64())], names=["doc_id", "code"])


class Trees:
    """BK-trees of many cells at once; the first fingerprint of each cell is its root."""

    def __init__(self, cells: np.ndarray, codes: np.ndarray) -> None:
        """``cells`` is sorted and says which tree each fingerprint belongs to."""
        self.codes = codes
        self.cells, self.roots = np.unique(cells, return_index=True)
        at = self.roots[np.searchsorted(self.cells, cells)]
        waiting = np.flatnonzero(at != np.arange(len(codes)))
        at, edges, children = at[waiting], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        # In each step the first fingerprint at an unused edge becomes a node; the others move on to it.
        while len(waiting):
            edge = at * 65 + np.bitwise_count(codes[waiting] ^ codes[at])
            used, first, place = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(used)
            children.append(waiting[first])
            at = waiting[first][place]
            below = at != waiting
            waiting, at = waiting[below], at[below]
        order = np.argsort(np.concatenate(edges))
        self.edges, self.children = np.concatenate(edges)[order], np.concatenate(children)[order]

    def near(self, cells: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a searched fingerprint and a tree's one within the radius, as places in both arrays."""
        searches, nodes = [], []
        tree = np.searchsorted(self.cells, cells)
        search = np.flatnonzero(self.cells[np.minimum(tree, len(self.cells) - 1)] == cells)
        node = self.roots[tree[search]]
        while len(search):
            distance = np.bitwise_count(codes[search] ^ self.codes[node]).astype(np.int64)
            found = distance <= RADIUS
            searches.append(search[found])
            nodes.append(node[found])
            low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - RADIUS, 0))
            high = np.searchsorted(self.edges, node * 65 + np.minimum(distance + RADIUS, 64), "right")
            many = high - low
            search = np.repeat(search, many)
            node = self.children[np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)]
        return np.concatenate([np.zeros(0, np.int64), *searches]), np.concatenate([np.zeros(0, np.int64), *nodes])


def _least(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the smallest one that the links reach."""
    least = np.arange(n)
    while True:
        low, before = np.minimum(least[a], least[b]), least.copy()
        np.minimum.at(least, before[a], low)
        np.minimum.at(least, before[b], low)
        least = least[least]
        if (least == before).all():
            return least


def _links(cells: np.ndarray, codes: np.ndarray, held: np.ndarray, sought: np.ndarray) -> pa.RecordBatch:
    """Links that join all near fingerprints of each cell, one for each at most."""
    trees, members, searches = Trees(cells[held], codes[held]), np.flatnonzero(held), np.flatnonzero(sought)
    search, node = trees.near(cells[searches], codes[searches])
    least = _least(len(codes), searches[search], members[node])
    joined = np.flatnonzero(least != np.arange(len(codes)))
    columns = [codes[joined].view(np.int64), codes[least[joined]].view(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "leader"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Searches whole cells; rows come sorted by cell."""
    names = ["cell", "code", "held", "sought"]
    rest = None
    for batch in batches:
        rows = [batch[name].to_numpy(zero_copy_only=False) for name in names]
        rows = rows if rest is None else [np.concatenate(pair) for pair in zip(rest, rows)]
        # The last cell may go on in the next batch.
        whole = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
        rest = [column[whole:] for column in rows]
        if whole:
            yield _links(rows[0][:whole], rows[1][:whole].view(np.uint64), rows[2][:whole], rows[3][:whole])
    if rest is not None and len(rest[0]):
        yield _links(rest[0], rest[1].view(np.uint64), rest[2], rest[3])


def _found(cells: DataFrame) -> DataFrame:
    """Links between the near fingerprints of each cell (cell, code, held in its tree, sought in it)."""
    sorted_cells = cells.select("cell", "code", "held", "sought").repartition("cell").sortWithinPartitions("cell")
    return sorted_cells.mapInArrow(_search, "node long, leader long")


def _shards(codes: DataFrame) -> DataFrame:
    """Each fingerprint once for every two blocks, with the shard of those that agree in both."""

    def bits(first: int, width: int) -> Column:
        return F.shiftrightunsigned("code", first).bitwiseAND(F.lit((1 << width) - 1).cast("long"))

    pairs = enumerate(combinations(BLOCKS, 2))
    keys = [F.lit(i << 32).cast("long") + F.shiftleft(bits(*a), 13) + bits(*b) for i, (a, b) in pairs]
    return codes.select("code", F.explode(F.array(*keys)).alias("shard"))


def near_fingerprints(codes: DataFrame, part: int = PART) -> DataFrame:
    """The components of distinct fingerprints ``code``: node, and the smallest one it reaches as root.

    Fingerprints without a near one are left out. ``part`` is how many one tree holds.
    """
    shards = _shards(codes)
    sizes = stored(shards.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "shard-sizes")
    parts = F.ceil(F.col("n") / part).cast("long")
    shared = stored(
        shards.join(sizes, "shard")
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("shard", "code"), F.col("parts"))),
        "shards",
    )
    everyone = F.lit(True).alias("held"), F.lit(True).alias("sought")
    links = stored(_found(shared.select(F.xxhash64("shard", "part").alias("cell"), "code", *everyone)).distinct(), "links")
    roots = stored(components(links), "components")
    large = shared.filter("parts > 1")
    if large.isEmpty():
        return roots

    # In a shard of several trees, those outside its largest component have yet to meet the other trees.
    rooted = large.join(roots, F.col("code") == F.col("node"), "left").select(
        "shard", "parts", "part", "code", F.coalesce("root", "code").alias("root")
    )
    counts = rooted.groupBy("shard", "root").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").alias("all"), F.max("n").alias("most"), F.max_by("root", F.struct("n", "root")).alias("main")
    main = counts.groupBy("shard").agg(*total).filter("all > most")
    slices = F.ceil((F.col("all") - F.col("most")) / part).cast("long")
    open_shards = stored(rooted.join(main.withColumn("slices", slices), "shard"), "open-shards")
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    held = open_shards.withColumn("slice", upto("slices")).select("shard", "part", "slice", "code", F.lit(True).alias("held"), F.lit(False).alias("sought"))
    outside = open_shards.filter("root != main").withColumn("slice", F.pmod(F.xxhash64("code"), F.col("slices")))
    sought = outside.withColumn("part", upto("parts")).select("shard", "part", "slice", "code", F.lit(False).alias("held"), F.lit(True).alias("sought"))
    more = _found(held.unionByName(sought).withColumn("cell", F.xxhash64("shard", "part", "slice")))
    return components(more.unionByName(roots.select("node", F.col("root").alias("leader"))))


def group_by_fingerprint(docs: DataFrame, part: int = PART) -> DataFrame:
    """Each document's fingerprint, as 16 hexadecimal digits, and the smallest id of its group."""
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(text.mapInArrow(_fingerprints, "doc_id long, code long"), "fingerprints")
    codes = stored(rows.groupBy("code").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = near_fingerprints(codes.select("code"), part)
    rooted = codes.join(roots, F.col("code") == F.col("node"), "left").withColumn("root", F.coalesce("root", "code"))
    named = stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "named")
    classes = stored(rooted.join(named, "root").select("code", "component_id"), "classes")
    digits = F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint")
    return rows.join(classes, "code").select("doc_id", digits, "component_id")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and group of every document of a data folder."""
    return group_by_fingerprint(read_documents(spark, data_dir))
