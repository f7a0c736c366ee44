"""Graph operators on the station network, as iterative DataFrame plans.

Each round is a join plus an aggregate over the edge list; the state of a
round is checkpointed to the session's checkpoint folder, which cuts the
lineage so a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.session import stable as _stable


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Labels every vertex ``id`` with the smallest id of its component.

    Min-label propagation over undirected edges, followed in each round by a
    shortcut step (a vertex adopts its label's label), which shortens chains
    so the number of rounds grows with the log of the diameter in practice.
    """
    und = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    und = _stable(und.unionByName(und.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = _stable(vertices.select("id", F.col("id").alias("label")).distinct())
    while True:
        offered = (
            und.join(labels.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("label").alias("offer"))
        )
        stepped = labels.join(offered, "id", "left").select(
            "id", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        parents = stepped.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        shortcut = _stable(
            stepped.join(parents, "label", "left").select("id", F.least("label", F.coalesce("grand", "label")).alias("label"))
        )
        changed = (
            shortcut.join(labels.withColumnRenamed("label", "old"), "id")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = shortcut
        if changed == 0:
            return labels


def bfs_hops(vertices: DataFrame, edges: DataFrame, source: str) -> DataFrame:
    """Fewest directed edges from ``source`` to each reachable vertex.

    Level-synchronous breadth-first search: each round joins the frontier to
    the edge list and removes vertices already reached with an anti-join.
    """
    reached = _stable(vertices.where(F.col("id") == source).select("id", F.lit(0).alias("hops")).distinct())
    frontier = reached
    hops = 0
    out_edges = _stable(edges.select("src", "dst").distinct())
    while not frontier.isEmpty():
        hops += 1
        frontier = _stable(
            frontier.select(F.col("id").alias("src"))
            .join(out_edges, "src")
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(reached, "id", "left_anti")
            .select("id", F.lit(hops).alias("hops"))
        )
        reached = _stable(reached.unionByName(frontier))
    return reached
