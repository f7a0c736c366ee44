"""The station network built from observed trips: its connected parts and
how many legs each station is from a hub."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators import graph
from tripwright.session import stable
from tripwright.sources.tables import trip_records

DEFAULT_HUB = "Station_1"


def _station_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per pair of departure and arrival station, NULLs included: all
    that the graph jobs need of the lines, read once."""
    pairs = trip_records(spark, data_dir).groupBy("DepartureStation", "ArrivalStation")
    return stable(pairs.agg(F.count(F.lit(1)).alias("lines")))


def _stations(pairs: DataFrame) -> DataFrame:
    ends = pairs.select(F.explode(F.array("DepartureStation", "ArrivalStation")).alias("id"))
    return ends.where(F.col("id").isNotNull()).distinct()


def _legs(pairs: DataFrame) -> DataFrame:
    """Directed legs with the number of lines on each."""
    both = pairs.where(F.col("DepartureStation").isNotNull() & F.col("ArrivalStation").isNotNull())
    return both.select(F.col("DepartureStation").alias("src"), F.col("ArrivalStation").alias("dst"), "lines")


def station_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station with its component (smallest station text) and its size."""
    pairs = _station_pairs(spark, data_dir)
    labels = graph.connected_components(_stations(pairs), _legs(pairs))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("station"), F.col("label").alias("component"), "size"
    )


def station_hops_from_hub(spark: SparkSession, data_dir: str, hub: str = DEFAULT_HUB) -> DataFrame:
    """Fewest legs from the hub to each reachable station, and the number of
    lines arriving from stations one leg closer."""
    pairs = _station_pairs(spark, data_dir)
    legs = _legs(pairs)
    hops = graph.bfs_hops(_stations(pairs), legs, hub)
    src_hops = hops.select(F.col("id").alias("src"), F.col("hops").alias("src_hops"))
    into = (
        legs.join(src_hops, "src")
        .join(hops.select(F.col("id").alias("dst"), "hops"), "dst")
        .where(F.col("src_hops") == F.col("hops") - 1)
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum("lines").alias("legs_into"))
    )
    return hops.join(into, "id", "left").select(
        F.col("id").alias("station"),
        F.col("hops").cast("int").alias("hops"),
        F.when(F.col("hops") == 0, F.lit(0)).otherwise(F.coalesce("legs_into", F.lit(0))).cast("long").alias("legs_into"),
    )
