"""Mixes the documents of several sources to target weights.

Each source gets a target in words. Its documents are taken whole, as often as
the target asks: every document once or more in full passes, and a random part
of them once more. A pass cuts the source into blocks in random order. The
blocks due from each source are dealt to output shards by a splitting tree:
each node halves its shards and draws from the multivariate hypergeometric
distribution how many blocks of each source go to either half. A shard thus
holds exactly its share of blocks, mixed as if all had been shuffled, and only
shuffles its own documents.

NULL sources form one source, the last. NULL and empty texts have no words and
are never taken. Repeated rows are taken together, as often as each other. A
seed fixes all draws, so reruns agree.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripwright.llm.common import literal_table, read_documents, stored, words

#: Words in a block, about; a source has at most MOST_BLOCKS, which then hold more.
BLOCK_WORDS = 100_000
MOST_BLOCKS = 4096
#: Single documents that bring a source's last block nearer to its target.
FILLERS = 3


def word_targets(sizes: list[int], weights: list[float], total: float, repeats: float) -> list[float]:
    """Shares ``total`` by weight; no target passes ``repeats`` times its size.

    What a full source can't take is shared again among the others by weight.
    """
    full: set[int] = set()
    while True:
        left = total - sum(repeats * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        target = [repeats * n if i in full else left * w / weight for i, (n, w) in enumerate(zip(sizes, weights))]
        above = {i for i, n in enumerate(sizes) if target[i] > repeats * n}
        if not above:
            return target
        full |= above


def split_blocks(quotas: list[int], shards: int, rng: np.random.Generator) -> list[list[int]]:
    """For each shard, how many blocks it gets from each source."""
    if shards == 1:
        return [quotas]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, sum(quotas) * left // shards, method="marginals").tolist()
    rest = [q - d for q, d in zip(quotas, drawn)]
    return split_blocks(drawn, left, rng) + split_blocks(rest, shards - left, rng)


def _draw(row: Column, *salt) -> Column:
    """A number in [0, 1) that the row and the salt decide."""
    return F.shiftrightunsigned(F.xxhash64(row, *[F.lit(s) for s in salt]), 11) / float(1 << 53)


#: Ranges of draws that the partial pass takes, each up to a size.
PARTS = "parts array<struct<start:double,stop:double,most:long>>"


def _in_parts() -> Column:
    held = lambda p: (F.col("draw") >= p["start"]) & (F.col("draw") < p["stop"]) & (F.col("size") <= p["most"])
    return F.exists("parts", held)


def _choose_parts(sized: DataFrame, plan: list[dict]) -> None:
    """Finds for each source which documents the last, partial pass takes.

    Whole blocks come first, then documents of the next block in the order of
    their draws. Those too large for what is left are passed over. At last
    single documents from anywhere fill what remains. The driver gets one row
    per source and step.
    """
    schema = f"source string, blocks long, left double, block long, {PARTS}"
    by_source = {p["source"]: p for p in plan}

    def known() -> DataFrame:
        held = literal_table(sized.sparkSession, plan, schema).withColumnRenamed("source", "_of")
        return sized.filter("size > 0").join(held, F.col("source").eqNullSafe(F.col("_of")))

    def take(chosen: DataFrame, order: str, part) -> None:
        """Takes rows of each source in order for as long as their sum fits."""
        so_far = F.sum("size").over(Window.partitionBy("source").orderBy(order))
        fits = chosen.withColumn("sum", so_far).filter("sum <= left")
        for r in fits.groupBy("source").agg(F.max(order).alias("last"), F.max("sum").alias("sum")).collect():
            p = by_source[r.source]
            p["parts"] = [*p["parts"], part(p, r["last"])]
            p["left"] -= r["sum"]

    after = lambda draw: float(np.nextafter(draw, 2))
    most = 1 << 62
    block = F.floor(F.col("draw") * F.col("blocks"))
    sums = known().groupBy("source", "left", block.alias("b")).agg(F.sum("size").alias("size"))
    take(sums, "b", lambda p, b: {"start": 0.0, "stop": (b + 1) / p["blocks"], "most": most})
    for p in plan:
        p["block"] = round(p["parts"][0]["stop"] * p["blocks"]) if p["parts"] else 0
    for _ in range(3):
        inside = known().filter((block == F.col("block")) & ~_in_parts() & (F.col("size") <= F.col("left")))
        take(inside, "draw", lambda p, d: {"start": p["block"] / p["blocks"], "stop": after(d), "most": int(p["left"])})
    for _ in range(FILLERS):
        same = known().filter(~_in_parts()).groupBy("source", "left", "draw").agg(F.sum("size").alias("size"))
        best = same.filter("size <= left").groupBy("source").agg(F.max(F.struct("size", "draw")).alias("best"))
        for r in best.collect():
            p, (size, draw) = by_source[r.source], r["best"]
            p["parts"] = [*p["parts"], {"start": draw, "stop": after(draw), "most": most}]
            p["left"] -= size


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: float = 2, shards: int = 16, seed: int = 1
) -> DataFrame:
    """Every document with its words and the shards that take it, once for each time it is taken.

    Returns ``doc`` (the input row), ``size``, ``source_size``, ``target`` and
    ``shards``. Sources in code point order, NULL last, take the weights in
    turn. The targets share ``share`` times all words.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("doc"), F.col("source"), F.size(words(F.col("text"))).cast("long").alias("size"))
    identity = F.struct(F.col("doc.doc_id"), F.crc32(F.coalesce(F.col("doc.text"), F.lit("")).cast("binary")))
    rows = rows.withColumn("draw", _draw(identity, seed))
    sized = stored(rows.select("source", "size", "draw"), "mixing")
    totals = {r.source: r.n for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[s] for s in names]
    targets = word_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], share * sum(sizes), repeats) if names else []

    plan = []
    for source, size, target in zip(names, sizes, targets):
        passes = int(target // size) if size else 0
        blocks = min(MOST_BLOCKS, size // BLOCK_WORDS + 1)
        plan.append({"source": source, "source_size": size, "target": target, "passes": passes, "blocks": blocks, "left": target - passes * size, "block": 0, "parts": []})
    _choose_parts(sized, plan)

    quotas = [p["passes"] * p["blocks"] + min(p["block"] + 1, p["blocks"]) for p in plan]
    dealt = np.array(split_blocks(quotas, shards, np.random.default_rng(seed))).reshape(shards, len(plan))
    for p, ends in zip(plan, dealt.cumsum(axis=0).T.tolist()):
        p["ends"] = ends
    schema = "source string, source_size long, target double, passes int, blocks long, block long, " + PARTS + ", ends array<long>"
    known = literal_table(spark, plan, schema).withColumnRenamed("source", "_of")

    def shard(passed: Column, draw: Column, most: Column) -> Column:
        """The shard whose range of the source's blocks holds this one."""
        block = passed * F.col("blocks") + F.least(F.floor(draw * F.col("blocks")), most)
        return F.size(F.filter("ends", lambda end: end <= block))

    in_full = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("passes")), lambda k: k < F.col("passes")),
        lambda k: shard(k, F.shiftrightunsigned(F.xxhash64("draw", k), 11) / float(1 << 53), F.col("blocks")),
    )
    last = F.when(_in_parts(), F.array(shard(F.col("passes"), F.col("draw"), F.col("block")))).otherwise(F.array().cast("array<int>"))
    taken = F.when(F.col("size") > 0, F.concat(in_full, last)).otherwise(F.array().cast("array<int>"))
    joined = rows.join(known, F.col("source").eqNullSafe(F.col("_of")))
    return joined.select("doc", "size", "source_size", "target", taken.alias("shards"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, shard by shard, shuffled within each."""
    taken = mix_sources(docs, **options).select("doc", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64("doc.doc_id", "copy", "shard")
    spread = taken.withColumn("_order", order).repartitionByRange("shard", "_order")
    return spread.sortWithinPartitions("shard", "_order").select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document of a data folder."""
    mixed = mix_sources(read_documents(spark, data_dir).select("doc_id", "source", "text"))
    taken = (F.size("shards") * F.col("size")).cast("long")
    return mixed.select("doc.doc_id", "size", "source_size", "target", taken.alias("taken"), "shards")
