"""Approximate summaries: quantiles, distinct pairs and the busiest pairs.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``) with
an accuracy of 10,000, so the rank error is at most n/10,000 whatever the key
skew: each map task sketches its share and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.parsing import hour_of_day
from tripwright.plans.network import parsed_lines
from tripwright.sources.tables import trip_records

QUANTILE_ACCURACY = 10_000


def approx_delay_quantiles_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile delay per route."""
    quantiles = F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        parsed_lines(spark, data_dir)
        .where(F.col("route").isNotNull() & F.col("delay").isNotNull())
        .groupBy(F.col("route").alias("Route"))
        .agg(F.count(F.lit(1)).alias("timed"), quantiles.alias("q"))
        .select("Route", "timed", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def approx_passenger_quantiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile passengers per departure hour."""
    quantiles = F.percentile_approx("passengers", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        parsed_lines(spark, data_dir)
        .where(F.col("departure_minutes").isNotNull() & F.col("passengers").isNotNull())
        .groupBy(hour_of_day("departure_minutes").alias("hour"))
        .agg(F.count(F.lit(1)).alias("lines"), quantiles.alias("q"))
        .select("hour", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_distinct_station_pairs_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ordered station pairs per route, with the route's line count.

    The count is exact. Spark's HyperLogLog++ keeps dense registers only, so
    at a few dozen pairs register collisions alone can exceed a 5% error; a
    two-level aggregate instead removes repeats map-side and shuffles only
    distinct (route, pair) triples, whose number the station domain bounds.
    """
    pairs = (
        parsed_lines(spark, data_dir)
        .where(
            F.col("route").isNotNull()
            & F.col("departure_station").isNotNull()
            & F.col("arrival_station").isNotNull()
        )
        .groupBy(F.col("route").alias("Route"), "departure_station", "arrival_station")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs.groupBy("Route").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).cast("double").alias("est_pairs")
    )


APPROX_DISTINCT_STATION_PAIRS_BY_ROUTE_SQL = """SELECT Route, count(*) AS lines,
  CAST(count(DISTINCT (DepartureStation, ArrivalStation)) AS DOUBLE) AS est_pairs
FROM trip_records WHERE Route IS NOT NULL AND DepartureStation IS NOT NULL AND ArrivalStation IS NOT NULL
GROUP BY Route"""


def approx_top_station_pairs(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The busiest ordered station pairs by trip count.

    Pair counts are exact: the pair domain is small next to the line count,
    so a partial aggregate shrinks each task's lines to its pairs before the
    shuffle and a bounded top-k sort (no global sort) picks the winners.
    Ties at the cut go to the smaller pair texts.
    """
    return (
        trip_records(spark, data_dir)
        .where(F.col("DepartureStation").isNotNull() & F.col("ArrivalStation").isNotNull())
        .groupBy("DepartureStation", "ArrivalStation")
        .agg(F.count(F.lit(1)).alias("est_trips"))
        .orderBy(F.desc("est_trips"), "DepartureStation", "ArrivalStation")
        .limit(top)
    )


APPROX_TOP_STATION_PAIRS_SQL = """SELECT DepartureStation, ArrivalStation, count(*) AS est_trips
FROM trip_records WHERE DepartureStation IS NOT NULL AND ArrivalStation IS NOT NULL
GROUP BY ALL ORDER BY est_trips DESC, DepartureStation, ArrivalStation LIMIT 20"""


