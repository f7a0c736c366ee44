"""Typed view of raw trip lines, the parsing every other operator builds on."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.functions.parsing import clock_match, minutes_of_match, service_date, whole_number
from tripwright.sources.tables import RAW_TEXT_COLUMNS

PARSED_COLUMNS = (
    "source_file",
    "line_no",
    "service_date",
    "transport_type",
    "route",
    "departure_minutes",
    "arrival_minutes",
    "passengers",
    "departure_station",
    "arrival_station",
    "delay",
)


@cache
def _typed_columns() -> tuple[list[Column], list[Column]]:
    """The columns of both projections of :func:`typed_lines`.

    Columns belong to no table. They are built once, since each stream trigger uses
    them and building them takes longer than parsing a small file.
    """
    matched = [
        service_date("Date").alias("service_date"),
        clock_match("DepartureTime").alias("_dep"),
        clock_match("ArrivalTime").alias("_arr"),
        whole_number("Passengers").alias("passenger_count"),
        whole_number("Delay").alias("delay_minutes"),
    ]
    typed = [
        F.col("service_date"),
        minutes_of_match("_dep").alias("departure_minutes"),
        minutes_of_match("_arr").alias("arrival_minutes"),
        F.col("passenger_count"),
        F.col("delay_minutes"),
    ]
    return matched, typed


def typed_lines(records: DataFrame) -> DataFrame:
    """The raw columns plus their typed values, each pattern run once:
    service_date, departure_minutes, arrival_minutes, passenger_count and
    delay_minutes (names that cannot clash with the raw columns, as Spark
    resolves names without regard to case).

    Two projections: the first runs the patterns (clock matches, numbers,
    date), the second derives minutes from the matched text with string cuts.
    Catalyst keeps them apart because the matched values are used more than
    once, so each cell is scanned a single time inside one codegen stage.
    """
    matched, typed = _typed_columns()
    return records.select(*records.columns, *matched).select(*records.columns, *typed)


def parse_trip_records(records: DataFrame) -> DataFrame:
    """One typed row per raw line; labels stay exact text, bad values NULL.

    Clock minutes keep hours past midnight ('25:14' is 1514). Later column
    pruning reaches the Parquet reader through both projections.
    """
    return typed_lines(records.select("source_file", "line_no", *RAW_TEXT_COLUMNS)).select(
        "source_file",
        "line_no",
        "service_date",
        F.col("TransportType").alias("transport_type"),
        F.col("Route").alias("route"),
        "departure_minutes",
        "arrival_minutes",
        F.col("passenger_count").alias("passengers"),
        F.col("DepartureStation").alias("departure_station"),
        F.col("ArrivalStation").alias("arrival_station"),
        F.col("delay_minutes").alias("delay"),
    )
