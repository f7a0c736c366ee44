"""Exact top-k search by sorted lists without random access.

Vectors are quantized to whole numbers and cut into a few parts. Each task takes
some of the candidates and scores every part by itself, which gives each query
one list per part, sorted by that part's score. All lists are read from their
best end, step by step. What is read bounds every candidate's score from below
and above: a list still unread for a candidate adds at least its lowest entry and
at most the last one read. Reading stops when no candidate outside the lists
read so far can reach the k-th best score, the best ones of earlier candidates
included. Only candidates whose upper bound reaches it get their final scores.
The parts' results are then merged.

Queries come in blocks of bounded size, which are broadcast one by one, against
all candidates. Vectors that are NULL, empty, or hold NULL or non-finite
components take no part, and vectors of another length than the query's don't
match it. Ties go to the smaller id. Rows with
the query's id are not its candidates; other repeated ids are rows of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 1024
#: Queries broadcast at a time, queries scored together, and candidates whose lists are sorted together.
QUERY_BLOCK, SCORED_TOGETHER, CANDIDATE_BLOCK = 2048, 256, 8192
#: Lists for each query. More of them leave wider bounds, so that more candidates need their final scores.
LISTS = 2


def quantized(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """The usable vectors as whole numbers, floor(1024 x)."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), v.alias("v")).filter(finite & (F.size("v") > 0))
    return rows.select("vec_id", F.transform("v", lambda x: F.floor(x * SCALE).cast("double")).alias("v"))


def contenders(lists: np.ndarray, bar: float, k: int, slack: float = 0.0) -> np.ndarray:
    """Places of the candidates that can still be among a query's k best.

    ``lists`` has a row for each list, with every candidate's score in it.
    ``bar`` is the k-th best score known from other candidates, ``slack`` the
    most by which rounding can change a score.
    """
    n = lists.shape[1]
    ordered = np.sort(lists, axis=1)
    depth = max(k, n // 16)
    while depth < n:
        last = ordered[:, n - depth, None]
        read = lists >= last
        if n >= k:
            low = np.where(read, lists, ordered[:, :1]).sum(axis=0)
            bar = max(bar, np.partition(low, n - k)[n - k])
        if last.sum() < bar - slack:
            return np.flatnonzero(np.where(read, lists, last).sum(axis=0) >= bar - slack)
        depth *= 2
    return np.flatnonzero(lists.sum(axis=0) >= bar - slack)


def _search(queries: list[tuple[int, list[float]]], k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    by_length: dict[int, tuple[list[int], list[list[float]]]] = {}
    for query_id, v in queries:
        ids, values = by_length.setdefault(len(v), ([], []))
        ids.append(query_id)
        values.append(v)

    def best(ids: np.ndarray, values: np.ndarray, known: dict[int, np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """Results among these candidates; ``known`` keeps each query's k best scores so far."""
        query_ids, vectors = by_length.get(values.shape[1], ([], []))
        parts = np.array_split(np.arange(values.shape[1]), LISTS)
        whole = values.astype(np.int64)
        for start in range(0, len(query_ids), SCORED_TOGETHER):
            block = np.array(vectors[start : start + SCORED_TOGETHER])
            scored = np.stack([block[:, part] @ values[:, part].T for part in parts], axis=1)
            # Only scores beyond 53 bits are rounded; for others this is far below 1.
            slack = np.abs(block).max() * np.abs(values).max() * values.shape[1] ** 2 * 2.0**-52
            for query_id, query, lists in zip(query_ids[start:], block.astype(np.int64), scored):
                others = np.flatnonzero(ids != query_id)
                so_far = known.get(query_id, np.empty(0, np.int64))
                bar = so_far[-1] if len(so_far) == k else -np.inf
                left = others[contenders(lists if len(others) == len(ids) else lists[:, others], bar, k, slack)]
                scores = whole[left] @ query
                order = np.lexsort((ids[left], -scores))[:k]
                known[query_id] = -np.sort(-np.concatenate([so_far, scores[order]]))[:k]
                for i in order:
                    yield query_id, int(ids[left[i]]), int(scores[i])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}
        known: dict[int, np.ndarray] = {}

        def flush(length: int) -> pa.RecordBatch:
            ids, values = held.pop(length)
            found = list(best(np.concatenate(ids), np.concatenate(values).reshape(-1, length), known))
            columns = zip(*found) if found else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

        for batch in batches:
            lengths = np.asarray(batch["v"].value_lengths())
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                ids, values = held.setdefault(int(length), ([], []))
                ids.append(rows["vec_id"].to_numpy(zero_copy_only=False))
                values.append(rows["v"].flatten().to_numpy(zero_copy_only=False))
                if sum(map(len, ids)) >= CANDIDATE_BLOCK:
                    yield flush(int(length))
        for length in list(held):
            yield flush(length)

    return run


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Each query's k highest inner products with other rows: query_id, rank, vec_id and score.

    Both tables come from ``quantized``; ids are not NULL.
    """
    queries = queries.groupBy("vec_id").agg(F.min("v").alias("v"))
    block = F.floor((F.row_number().over(Window.partitionBy("part").orderBy("vec_id")) - 1) / QUERY_BLOCK)
    spread = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, queries.count() // QUERY_BLOCK))))
    blocks = spread.withColumn("block", block)
    found = []
    for key in blocks.select("part", "block").distinct().collect():
        rows = blocks.filter((F.col("part") == key.part) & (F.col("block") == key.block)).select("vec_id", "v").collect()
        search = _search([(r.vec_id, r.v) for r in rows], k)
        found.append(candidates.mapInArrow(search, "query_id long, vec_id long, score long"))
    if not found:
        return candidates.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best matches of every hundredth vector of a data folder among all others."""
    vectors = quantized(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding").filter("vec_id is not null")
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors)
