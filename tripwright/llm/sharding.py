"""Deals rows to shards by descending a tree of regions, racks and shards.

At each level a row draws one number per child from its id and the child's
name, scaled by the child's weight, and follows the smallest. A child's chance
is its share of the weight. When weights change, rows move only into subtrees
that gained weight, or out of those that lost some.

Shards added later stand in regions of their own: no older subtree changes its
weight, so one more shard takes rows only into itself. NULL ids count as one
id. Rows of equal id share a shard whatever their text.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.common import numbered, read_documents

#: Shards a tree starts with, two to a rack and two racks to a region.
FOUNDING = 8
LEAF = "struct<name:string,weight:double,shard:int>"
TREE = f"array<struct<name:string,weight:double,below:array<struct<name:string,weight:double,below:array<{LEAF}>>>>>"


def shard_tree(weights: list[float], founding: int = FOUNDING) -> list[dict]:
    """Regions of racks of shards, numbered in the order of their weights."""
    regions: dict[int, dict[int, list]] = {}
    for i, weight in enumerate(weights):
        region, rack = (i // 4, i % 4 // 2) if i < founding else (i, 0)
        regions.setdefault(region, {}).setdefault(rack, []).append({"name": f"shard {i}", "weight": weight, "shard": i})

    def node(name: str, below: list[dict]) -> dict:
        return {"name": name, "weight": sum(x["weight"] for x in below), "below": below}

    return [node(f"region {r}", [node(f"rack {r}.{k}", s) for k, s in racks.items()]) for r, racks in regions.items()]


def assigned_shard(key: Column, tree: list[dict]) -> Column:
    """The shard that the key's weighted draws lead to."""

    def chosen(children: Column) -> Column:
        def draw(child: Column) -> Column:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / float(1 << 53)
            return F.struct((-F.ln(uniform) / child["weight"]).alias("draw"), child.alias("child"))

        return F.array_min(F.transform(F.filter(children, lambda c: c["weight"] > 0), draw))["child"]

    region = chosen(F.from_json(F.lit(json.dumps(tree)), TREE))
    return chosen(chosen(region["below"])["below"])["shard"]


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8, founding: int = FOUNDING) -> DataFrame:
    """Shard and place of every document of a data folder, and its shard if there were one more.

    ``founding`` is the number of shards that the tree started with; it stays as shards are added.
    """
    if shards < founding:
        raise ValueError(f"a tree that started with {founding} shards can't have {shards}")
    docs = read_documents(spark, data_dir)
    utf8 = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    dealt = docs.select(
        "doc_id",
        (F.octet_length(utf8) + 1).cast("long").alias("size"),
        F.crc32(utf8).alias("text_crc32"),
        F.lit("key").alias("law"),
        assigned_shard(F.col("doc_id"), shard_tree([1.0] * shards, founding)).alias("shard"),
        assigned_shard(F.col("doc_id"), shard_tree([1.0] * (shards + 1), founding)).alias("grown_shard"),
    )
    placed = numbered(dealt, "shard", ["doc_id", "text_crc32", "size"], "slot", "sharding")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")


def write_shards(docs: DataFrame, path: str, weights: list[float]) -> None:
    """Writes each shard's documents to a folder of its own under ``path``."""
    shard = assigned_shard(F.col("doc_id"), shard_tree(weights))
    docs.withColumn("shard", shard).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
