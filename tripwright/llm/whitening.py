"""Whitens embeddings: projects them on their main directions, each with unit variance.

Components become whole numbers, floor(256 c), so that the sums behind the
covariance are exact and don't depend on how rows are spread over tasks.

1. Each distinct vector counts once, so that repeated ones don't bend the fit.
2. Bit-sliced scatter: a block of rows keeps, for each dimension and each bit of
   what the entries exceed their least one by, that bit of all rows packed into
   words. The ones in the AND of two such planes, weighted by both bits' values,
   add up to the exact cross-product of two dimensions.
3. The cross-products of all blocks are summed, centred as integers and only then
   divided, and the eigenvectors of that covariance are the components.

Vectors that are NULL, empty, or hold NULL or non-finite entries take no part.
Vectors of different lengths are whitened apart. Directions without variance have
no component, so a length with one distinct vector, like an empty table, gives no
rows. Repeated and NULL ids are rows of their own. Other columns aren't read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.common import stored

SCALE = 256
COMPONENTS = 4
#: Entries whose bit planes a task holds at a time.
BLOCK = 1 << 20
#: Products can pass 64 bits, so tasks send them in parts of so many bits.
PART = 48


class Directions(NamedTuple):
    """The fit of one vector length: rows, sums by dimension, and the components with their variances."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    total: float


def whole_vectors(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """The usable vectors as whole numbers ``x``."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.select(F.col(id_column).cast("long").alias("vec_id"), v.alias("v")).filter(finite & (F.size("v") > 0))
    return usable.select("vec_id", F.transform("v", lambda c: F.floor(c * SCALE)).alias("x"))


def cross_products(rows: np.ndarray) -> np.ndarray:
    """The exact sums of x_i * x_j over the rows, as Python integers."""
    n, d = rows.shape
    least = rows.min(axis=0)
    above = np.zeros((d, -(-n // 64) * 64), np.uint64)
    above[:, :n] = (rows.astype(np.uint64) - least.astype(np.uint64)).T
    bits = int(above.max()).bit_length()
    planes = np.empty((d, bits, above.shape[1] // 64), np.uint64)
    for b in range(bits):
        plane = (above >> np.uint64(b) & np.uint64(1)).astype(np.uint8)
        planes[:, b] = np.packbits(plane, axis=1).view(np.uint64)
    number = np.int64 if 2 * bits + n.bit_length() < 63 else object
    weights = np.array([1 << b for b in range(bits)], number)
    products = np.zeros((d, d), number)
    for i in range(d):
        for b in range(bits):
            common = np.bitwise_count(planes & planes[i, b]).sum(axis=2, dtype=np.int64)
            products[i] += (common.astype(number) @ weights) * weights[b]
    sums = np.bitwise_count(planes).sum(axis=2, dtype=np.int64).astype(object) @ weights.astype(object)
    least = least.astype(object)
    return products.astype(object) + np.outer(least, sums) + np.outer(sums, least) + n * np.outer(least, least)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    lengths = batch["x"].value_lengths().to_numpy(zero_copy_only=False)
    for d in np.unique(lengths):
        rows = batch.filter(pa.array(lengths == d))
        yield rows, rows["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, d)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cross-products by vector length. A leading 1 in each vector adds the sums and the number of rows."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, rows in _by_length(batch):
            d = rows.shape[1]
            step = max(64, BLOCK // d)
            for start in range(0, len(rows), step):
                block = rows[start : start + step]
                block = np.hstack([np.ones((len(block), 1), np.int64), block])
                totals[d] = totals.get(d, 0) + cross_products(block)
    for d, products in totals.items():
        i, j = np.triu_indices(d + 1)
        sums, mask = products[i, j], (1 << PART) - 1
        parts = [sums & mask, sums >> PART & mask, sums >> 2 * PART]
        columns = [np.full(len(i), d), i, j, *(p.astype(np.int64) for p in parts)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["d", "i", "j", "low", "mid", "high"])


def directions(n: int, sums: np.ndarray, products: np.ndarray) -> Directions:
    """The components of a length's fit list, from exact sums."""
    centred = n * products - np.outer(sums, sums)
    covariance = (centred / n**2).astype(float)
    variances, vectors = np.linalg.eigh(covariance)
    real = variances > len(sums) * np.finfo(float).eps * variances[-1]
    best = np.flatnonzero(real)[::-1][:COMPONENTS]
    return Directions(n, sums, vectors[:, best], variances[best], float(np.trace(covariance)))


def fit(distinct: DataFrame) -> dict[int, Directions]:
    """The components for each vector length. Only sums reach Spark's driver, one for each pair of dimensions."""
    sent = distinct.select("x").mapInArrow(_scatter, "d long, i long, j long, low long, mid long, high long")
    summed = sent.groupBy("d", "i", "j").agg(*(F.sum(c).alias(c) for c in ("low", "mid", "high"))).toArrow()
    d, i, j, low, mid, high = (summed[c].to_numpy() for c in summed.column_names)
    sums = low.astype(object) + (mid.astype(object) << PART) + (high.astype(object) << 2 * PART)
    found = {}
    for length in np.unique(d):
        own, whole = d == length, np.zeros((length + 1, length + 1), object)
        whole[i[own], j[own]] = whole[j[own], i[own]] = sums[own]
        found[int(length)] = directions(whole[0, 0], whole[0, 1:], whole[1:, 1:])
    return found


def _exceeding(rows: np.ndarray, of: Directions) -> np.ndarray:
    """n x - S, as Python integers where 64 bits might not hold it."""
    largest = of.n * np.abs(rows.astype(float)).max(initial=0) + np.abs(of.sums.astype(float)).max()
    number = np.int64 if largest < 1 << 62 else object
    return rows.astype(number) * of.n - of.sums.astype(number)


def _squares(exceeding: np.ndarray) -> list[int | None]:
    """Each row's exact sum of squares, None where it passes 64 bits."""
    about = (exceeding.astype(float) ** 2).sum(axis=1)
    small, near = about < 1 << 62, (about >= 1 << 62) & (about < 1 << 64)
    sums = np.full(len(about), None, object)
    sums[small] = (exceeding[small].astype(np.int64) ** 2).sum(axis=1)
    sums[near] = (exceeding[near].astype(object) ** 2).sum(axis=1)
    return [v if v is not None and v < 1 << 63 else None for v in sums]


def _whitened(exceeding: np.ndarray, of: Directions) -> np.ndarray:
    return (exceeding / of.n).astype(float) @ of.vectors / np.sqrt(of.variances)


def _moments(found: dict[int, Directions]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows in _by_length(batch):
                of = found[rows.shape[1]]
                values = np.hstack([np.ones((len(rows), 1)), _whitened(_exceeding(rows, of), of)])
                i, j = np.triu_indices(values.shape[1])
                columns = [np.full(len(i), rows.shape[1]), i, j, (values.T @ values)[i, j]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["d", "i", "j", "total"])

    return run


def identity_errors(distinct: DataFrame, found: dict[int, Directions]) -> dict[int, float]:
    """How far the covariance of the whitened fit list is from the identity, measured on its rows."""
    sent = distinct.select("x").mapInArrow(_moments(found), "d long, i long, j long, total double")
    totals = {(r.d, r.i, r.j): r.total for r in sent.groupBy("d", "i", "j").agg(F.sum("total").alias("total")).collect()}
    errors = dict.fromkeys(found, 0.0)
    for (d, i, j), total in totals.items():
        if i > 0:
            n = found[d].n
            covariance = total / n - totals[d, 0, i] / n * totals[d, 0, j] / n
            errors[d] = max(errors[d], abs(covariance - (i == j)))
    return errors


def whiten(vectors: DataFrame) -> DataFrame:
    """Each vector's place along up to 4 components, one row for each.

    ``vectors`` comes from ``whole_vectors``. The columns are vec_id, component,
    n (vectors in the fit), deviation (squared distance from the mean times n
    squared; NULL where it passes 64 bits), whitened, explained (the component's
    share of the variance) and identity_error.
    """
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    found = fit(distinct)
    errors = identity_errors(distinct, found)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _by_length(batch):
                of = found[x.shape[1]]
                k, exceeding = len(of.variances), _exceeding(x, of)
                deviation = _squares(exceeding)
                columns = {
                    "vec_id": rows["vec_id"].take(pa.array(np.repeat(np.arange(len(x)), k))),
                    "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    "n": pa.array(np.full(len(x) * k, of.n, np.int64)),
                    "deviation": pa.array([v for v in deviation for _ in range(k)], pa.int64()),
                    "whitened": pa.array(_whitened(exceeding, of).ravel()),
                    "explained": pa.array(np.tile(of.variances / of.total if k else [], len(x)), pa.float64()),
                    "identity_error": pa.array(np.full(len(x) * k, errors[x.shape[1]])),
                }
                yield pa.RecordBatch.from_pydict(columns)

    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return vectors.mapInArrow(place, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings of a data folder, whitened."""
    return whiten(whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding"))
