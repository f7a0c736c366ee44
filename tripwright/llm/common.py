"""Steps that several corpus operators share: words, stored intermediates, numbering."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.session import run_folder
from tripwright.sources.filesystem import remove_own_folder

#: A gap between words: runs of space, tab, line feed, vertical tab, form feed and carriage return.
GAP = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` names it often."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that ``stored`` writes inside this block, once the block is done.

    What is to outlast the block is stored with ``lasting``.
    """
    paths: list[str] = []
    before = _temporary.set(paths)
    try:
        yield
    finally:
        _temporary.reset(before)
        for path in paths:
            remove_own_folder(spark, path)


def stored(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """``df`` as a Parquet table in the cluster's shared run folder.

    Later steps read the table, so a lost executor costs no recomputation of
    what came before, and each of them sees the same rows.
    """
    path = run_folder(df.sparkSession, name)
    if not lasting and (paths := _temporary.get()) is not None:
        paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table of the driver's as part of the plan itself."""
    held = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(held))


def numbered(df: DataFrame, group: str, order: list[str], number: str, name: str) -> DataFrame:
    """Adds gapless numbers from 0 within each ``group``, however large one is.

    Rows are ranked inside (group, piece), a piece being the rows that one task
    read, and each piece starts where the pieces before it end. The offsets
    come from one row per group and piece. ``group`` holds no NULL.
    """
    pieces = stored(df.withColumn("_piece", F.spark_partition_id()), name)
    before = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        pieces.groupBy(group, "_piece")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .select(F.col(group).alias("_group"), F.col("_piece").alias("_of"), "_start")
    )
    rank = F.row_number().over(Window.partitionBy(group, "_piece").orderBy(*order))
    return (
        pieces.withColumn("_rank", rank)
        .join(starts, (F.col(group) == F.col("_group")) & (F.col("_piece") == F.col("_of")))
        .withColumn(number, F.col("_start") + F.col("_rank") - 1)
        .drop("_piece", "_rank", "_group", "_of", "_start")
    )
