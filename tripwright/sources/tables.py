"""The four landing-zone tables, read from a folder of Parquet files.

``trip_records`` holds one row per data line of a landed raw CSV file, cells as
raw text; ``landing_files``, ``processed_files`` and ``archive_files`` list the
objects in the raw, processed and archive zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TEXT_COLUMNS = (
    "Date",
    "TransportType",
    "Route",
    "DepartureTime",
    "ArrivalTime",
    "Passengers",
    "DepartureStation",
    "ArrivalStation",
    "Delay",
)
TRIP_RECORD_COLUMNS = ("source_file", "line_no") + RAW_TEXT_COLUMNS
LISTING_COLUMNS = ("path", "name", "size_bytes", "modified_at")

TRIP_RECORDS_SCHEMA = "source_file string, line_no int, " + ", ".join(
    f"{c} string" for c in RAW_TEXT_COLUMNS
)
LISTING_SCHEMA = "path string, name string, size_bytes bigint, modified_at timestamp"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_records").select(*TRIP_RECORD_COLUMNS)


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files").select(*LISTING_COLUMNS)


def processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "processed_files").select(*LISTING_COLUMNS)


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_files").select(*LISTING_COLUMNS)


def lines_of(records: DataFrame, selected: DataFrame, small: bool) -> DataFrame:
    """The selected batches' lines. A capped selection is collected (at most
    the cap's worth of paths) and becomes an IN filter that reaches the
    Parquet scan; an uncapped one, a row for each batch, is sent to the lines,
    which are not shuffled for it."""
    if small:
        paths = [r.source_file for r in selected.select("source_file").collect()]
        return records.where(F.col("source_file").isin(paths))
    return records.join(F.broadcast(selected.select("source_file")), "source_file", "left_semi")
