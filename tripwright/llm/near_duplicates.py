"""Groups near-duplicate documents by MinHash, banding and connected components.

A document is the set of its shingles, runs of neighbouring words. Two documents
are linked when 80% or more of their joint shingles are common; the groups are the
connected components of these links. Wider shingles link only closer copies, as a
changed word changes every shingle that holds it.

1. Each set is reduced to the minima of many universal hash functions. The
   minima, cut into bands, put similar sets into common buckets.
2. Documents with equal sets become one node, so copies cost nothing further.
3. Each bucket compares its nodes with one leader. Two bits of each minimum
   first estimate the similarity, then the full sets confirm it.
4. Alternating large-star and small-star steps find the components.
5. Buckets that still hold nodes of several components may be crowded by a common
   passage. Their nodes are dealt anew by their rare shingles. With all shingles in
   one order from rare to common, everything that two sets have in common comes after
   their rarest common shingle, so a pair meets only at shingles after which both
   sets still hold enough. For the smaller set these are its rarest ninth. Such
   buckets try new leaders, until every two nodes that can meet are compared or
   known to be in one component.

Texts without words have empty sets and stand alone. Every row is a document
of its own, also where ids repeat or are NULL. A group is named after its
smallest id; NULL ids name none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.common import read_documents, stored, temporary_tables
from tripwright.llm.shingles import mixed, shingle_sets

#: A link needs this share of common shingles, in percent.
SIMILAR = 80
#: At 80% similarity a pair shares a bucket with probability 0.9995.
BANDS, ROWS = 32, 7
#: At 80% similarity more minima than this differ in their two bits for 2 pairs in a million.
UNLIKE = 60
#: A bucket compares so many times more leaders in each round as in the one before.
MORE_LEADERS = 16
PLACES = 1 << 31
#: Shingles are told rare from common by counters of which each counts many of them.
COUNTERS = 1 << 20


def _functions() -> tuple[np.ndarray, np.ndarray]:
    draws = np.random.default_rng(11).integers(0, 1 << 63, (2, BANDS * ROWS, 1), np.uint64)
    return draws[0] * np.uint64(2) + np.uint64(1), draws[1]


def _minima(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1024):
        least = np.minimum(least, (factors * shingles[i : i + 1024] + offsets).min(axis=1))
    return least


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """For each row its set's size, identity, buckets and two bits of each minimum."""
    factors, offsets = _functions()
    places = np.arange(1, ROWS + 1, dtype=np.uint64)
    for batch in batches:
        sizes, ones, twos, buckets, signatures = [], [], [], [], []
        for shingles in shingle_sets(batch["text"], width):
            least = _minima(shingles, factors, offsets)
            sizes.append(len(shingles))
            ones.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
            twos.append(int(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)))
            keys = mixed((mixed(least.reshape(BANDS, ROWS) + places)).sum(axis=1, dtype=np.uint64))
            buckets.append(keys.view(np.int64) if len(shingles) else [])
            bits = np.zeros((2, 256), bool)
            bits[:, : len(least)] = mixed(least) >> np.array([[0], [1]], np.uint64) & np.uint64(1)
            signatures.append(np.packbits(bits).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ones, pa.int64()), pa.array(twos, pa.int64()), pa.array(buckets, pa.list_(pa.int64())), pa.array(signatures, pa.list_(pa.int64()))],
            names=["row", "doc_id", "n_shingles", "one", "two", "buckets", "signature"],
        )


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, shingles in enumerate(shingle_sets(batch["text"], width)):
            yield pa.RecordBatch.from_arrays([batch["row"].slice(i, 1), pa.array([shingles.view(np.int64)], pa.list_(pa.int64()))], names=["row", "shingles"])


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (mixed(shingles) % np.uint64(COUNTERS)).astype(np.int64)


def _shingle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        counts += np.bincount(_counter(batch["shingles"].flatten().to_numpy().view(np.uint64)), minlength=COUNTERS)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["counter", "n"])


def rare_shingles(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Those shingles of a set, rarest first, of which a similar set must hold one among its own."""
    n = len(shingles)
    rarest = shingles[np.lexsort((shingles, counts[_counter(shingles)]))]
    return rarest[: n - -(-SIMILAR * n // 100) + 1]


def _smaller() -> Column:
    """Whether a node can be the smaller one of a similar pair that first meets in this bucket."""
    return (100 + SIMILAR) * F.col("rest") >= 2 * SIMILAR * F.col("size")


def _rare_buckets(sets: DataFrame) -> DataFrame:
    """Buckets of the sets (row, shingles) that share a rare shingle: node, band, bucket
    and ``rest``, how many shingles of the node come from this one on."""
    found = sets.mapInArrow(_shingle_counts, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, own in zip(batch["row"].to_pylist(), batch["shingles"]):
                rare = rare_shingles(own.values.to_numpy().view(np.uint64), counts)
                columns = [np.full(len(rare), row), rare.view(np.int64), len(own) - np.arange(len(rare)), np.full(len(rare), len(own))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "bucket", "rest", "size"])

    spread = stored(sets.mapInArrow(keys, "node long, bucket long, rest long, size long"), "rare")
    shared = spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bool_or(_smaller()).alias("any")).filter("n > 1 and any")
    return spread.join(shared.select("bucket"), "bucket", "left_semi").select("node", F.lit(0).alias("band"), "bucket", "rest")


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the rows whose full sets are similar enough."""
    for batch in batches:
        a, keep = batch["leader"].to_numpy(), []
        changes = np.flatnonzero(np.diff(a)) + 1
        # Rows of one leader follow each other and are compared with its set together.
        for start, stop in zip([0, *changes], [*changes, len(a)]):
            own = batch["leader_shingles"][start].values.to_numpy().view(np.uint64)
            others = batch["shingles"].slice(start, stop - start)
            values = others.flatten().to_numpy().view(np.uint64)
            found = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
            sizes = others.value_lengths().to_numpy()
            common = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
            keep.append(100 * common >= SIMILAR * (len(own) + sizes - common))
        yield batch.select(["node", "leader"]).filter(pa.array(np.concatenate(keep) if len(a) else [], pa.bool_()))


def components(links: DataFrame) -> DataFrame:
    """For each node of the links (node, leader) the smallest node it reaches, as ``root``.

    Each step reads neighbours' minima from a stored table, so that a node
    with very many links can be split over tasks.
    """

    def nearest(edges: DataFrame) -> DataFrame:
        return stored(edges.groupBy("node").agg(F.min("leader").alias("least")), "nearest").withColumnRenamed("node", "of")

    def joined(edges: DataFrame) -> DataFrame:
        return edges.join(nearest(edges), F.col("node") == F.col("of"))

    edge = lambda a, b: (F.greatest(a, b).alias("node"), F.least(a, b).alias("leader"))
    edges = stored(links.select(*edge(F.col("node"), F.col("leader"))).filter("node != leader").distinct(), "links")
    # Done when each node has one leader and no leader is a node itself.
    ends = F.inline(F.array(F.struct(F.col("node").alias("id"), F.lit(1).alias("led")), F.struct(F.col("leader").alias("id"), F.lit(0).alias("led"))))
    while not edges.select(ends).groupBy("id").agg(F.sum("led").alias("led"), F.min("led").alias("low")).filter("led > 1 or led = 1 and low = 0").isEmpty():
        both = edges.unionByName(edges.select(F.col("leader").alias("node"), F.col("node").alias("leader")))
        large = joined(both).filter("leader > node").select(F.col("leader").alias("node"), F.least("least", "node").alias("leader"))
        large = stored(large.distinct(), "large-star")
        pairs = F.array(F.struct(F.col("node"), F.col("least").alias("leader")), F.struct(F.col("leader").alias("node"), F.col("least").alias("leader")))
        small = joined(large).select(F.inline(pairs)).filter("node != leader")
        edges = stored(small.distinct(), "small-star")
    return edges.select("node", F.col("leader").alias("root"))


def _likely(held: DataFrame) -> DataFrame:
    """Pairs of a bucket's nodes and leaders that may be similar and are not yet in one component."""
    led = held.filter("leads").select("band", "bucket", *(F.col(c).alias(f"leader_{c}") for c in ("node", "root", "size", "rest", "signature")))
    enough = (100 + SIMILAR) * F.least("rest", "leader_rest") >= SIMILAR * (F.col("size") + F.col("leader_size"))
    differ = [F.get("signature", F.lit(i)).bitwiseXOR(F.get("leader_signature", F.lit(i))) for i in range(8)]
    unlike = sum(F.bit_count(differ[i].bitwiseOR(differ[i + 4])) for i in range(4))
    # Two leaders meet once.
    pairs = held.join(led, ["band", "bucket"]).filter("root != leader_root and (not leads or node > leader_node)")
    pairs = pairs.filter(enough & (unlike <= UNLIKE)).select("node", F.col("leader_node").alias("leader"))
    # A pair is small but its sets are not: a fixed number keeps adaptive execution from merging the tasks.
    return pairs.repartition(int(held.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node").distinct()


def chosen_rows(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Those of the numbered ``rows`` whose ``row`` is among the chosen ones.

    The texts stay where they are. Every task gets the chosen numbers instead, as one
    mask for 64 neighbouring rows, which is about 250 MB for a billion rows.
    """
    word, bit = F.shiftright("row", 6), F.col("row").bitwiseAND(F.lit(63)).cast("int")
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_mask")
    masks = chosen.groupBy(word.alias("_word")).agg(mask)
    held = rows.join(F.broadcast(masks), word == F.col("_word")).filter(F.getbit("_mask", bit) == 1)
    return held.select(*rows.columns)


def group_documents(docs: DataFrame, width: int = 2) -> tuple[DataFrame, DataFrame]:
    """The documents with a number for each ``row``, and each row's size and group.

    Documents are compared by shingles of ``width`` words.
    The second table has ``row``, ``doc_id``, ``n_shingles``, ``component_id``
    and ``keeper``, the row that stands for its group.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "documents")
    with temporary_tables(docs.sparkSession):
        return rows, stored(_grouped(rows, width), "groups", lasting=True)


def _grouped(rows: DataFrame, width: int) -> DataFrame:
    schema = "row long, doc_id long, n_shingles long, one long, two long, buckets array<long>, signature array<long>"
    text = rows.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"), F.col("doc.text").alias("text"))
    sketches = stored(text.mapInArrow(lambda batches: _sketch(batches, width), schema), "sketches")
    # The smallest id comes first, whatever the order of the rows.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    nodes = stored(sketches.filter("n_shingles > 0").groupBy("one", "two").agg(F.min("row").alias("node"), first), "nodes")

    own = sketches.join(nodes.select(F.col("node").alias("row")), "row", "left_semi")
    spread = own.select(F.col("row").alias("node"), F.posexplode("buckets").alias("band", "bucket"))
    crowded = spread.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    shared = stored(spread.join(crowded, ["band", "bucket"], "left_semi"), "buckets")
    signatures = sketches.select(F.col("row").alias("node"), F.col("n_shingles").alias("size"), "signature")
    unmet = shared.join(signatures, "node").withColumns({"rest": F.col("size"), "root": F.col("node")})
    compared = chosen_rows(text.select("row", "text"), shared.select(F.col("node").alias("row")))
    sets = stored(compared.mapInArrow(lambda batches: _sets(batches, width), "row long, shingles array<long>"), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        whole = pairs.join(sets.withColumnRenamed("row", "node"), "node")
        leaders = sets.select(F.col("row").alias("leader"), F.col("shingles").alias("leader_shingles"))
        return stored(whole.join(leaders, "leader").mapInArrow(_similar, "node long, leader long"), "confirmed")

    # A node has the same place in the order of all its buckets, so that they choose the same leaders.
    place = F.pmod(F.xxhash64("node"), F.lit(PLACES))
    roots, more, rare = None, 0, False
    while True:
        # Each pair has a smaller node, so only nodes that can be one need to lead.
        counts = F.count_if(_smaller()).alias("n"), F.min(F.when(_smaller(), place)).alias("first"), F.min("root").alias("low"), F.max("root").alias("high")
        split = unmet.groupBy("band", "bucket").agg(*counts).filter("low != high and n > 0").drop("low", "high")
        leads = _smaller() & ((place == F.col("first")) | (place * F.col("n") < F.lit(more * PLACES)))
        held = stored(unmet.join(split, ["band", "bucket"]).withColumn("leads", leads).drop("n", "first"), "held")
        if held.isEmpty():
            break
        found = confirmed(_likely(held))
        if roots is None or not found.isEmpty():
            roots = components(found if roots is None else found.unionByName(roots.withColumnRenamed("root", "leader")))
        # A leader has met all others of its bucket, so it needs no further round.
        unmet = held.filter("not leads").drop("leads", "root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        if rare:
            more = max(1, more) * MORE_LEADERS
        else:
            rare = True
            ends = F.min("root").alias("low"), F.max("root").alias("high")
            open_buckets = unmet.groupBy("band", "bucket").agg(*ends).filter("low != high").select("band", "bucket")
            left = unmet.join(open_buckets, ["band", "bucket"], "left_semi").select(F.col("node").alias("row")).distinct()
            dealt = _rare_buckets(stored(sets.join(left, "row", "left_semi"), "unmet-sets")).join(signatures, "node")
            unmet = stored(dealt.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "rare-buckets")

    if roots is None:
        roots = nodes.select("node", F.col("node").alias("root"))
    grouped = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = stored(grouped.groupBy("root").agg(F.min("first").alias("named")), "named")
    classes = stored(grouped.join(named, "root").select("one", "two", "named"), "classes")
    joined = sketches.join(classes, ["one", "two"], "left")
    alone = F.col("n_shingles") == 0
    return joined.select(
        "row",
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("named.doc_id")).alias("component_id"),
        F.when(alone, F.col("row")).otherwise(F.col("named.row")).alias("keeper"),
    )


def without_near_duplicates(docs: DataFrame, width: int = 2) -> DataFrame:
    """One document of each group, with its columns unchanged."""
    rows, groups = group_documents(docs, width)
    return chosen_rows(rows, groups.filter("row = keeper")).select("doc.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document of a data folder, and whether it stands for the group."""
    _, groups = group_documents(read_documents(spark, data_dir).select("doc_id", "text"))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
