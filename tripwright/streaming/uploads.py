"""Loads landed CSV files into one typed trip table as a stream.

Each file is read once, however late it lands, and a file sent again under a known
path is not read again. A file is always whole within a micro-batch, so its columns
bind by its own header. A micro-batch writes a folder of its own, which a replay
after a failure replaces, and progress lives in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.parsing import service_date
from tripwright.plans.uploads import UPLOAD_ZONE, csv_uploads, land_files
from tripwright.session import run_folder
from tripwright.sources.raw_files import line_origin, trip_cells, zone_parent
from tripwright.streaming.jobs import _epoch_write, _read_or_empty, _run, trigger_limit

TRIPS_SCHEMA = (
    "source_file string, Date date, TransportType string, Route string, DepartureTime string, ArrivalTime string, "
    "Passengers int, DepartureStation string, ArrivalStation string, Delay int"
)


def _whole(cell: str) -> Column:
    """A whole number, also where it is written like 12.0."""
    return F.regexp_extract(cell, r"^\s*(-?[0-9]+)(\.0)?\s*\z", 1).try_cast("int")


def load_files(spark: SparkSession, zone_root: str, table: str, checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Adds the trips of all files under ``zone_root`` that have not been read yet to ``table``."""
    parent = zone_parent(spark, zone_root)
    files = (
        spark.readStream.schema("value string")
        .option("lineSep", "\n")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", True)
        .options(**trigger_limit(files_per_trigger))
        # By default the source forgets files a week older than the newest: it
        # would skip late files and read re-sent ones again.
        .option("maxFileAge", "36500d")
        .text(zone_root)
        .select("value", *line_origin())
    )

    def load(batch: DataFrame, epoch_id: int) -> None:
        typed = {"Date": service_date("Date"), "Passengers": _whole("Passengers"), "Delay": _whole("Delay")}
        _epoch_write(trip_cells(batch, parent).drop("line_no").withColumns(typed), table, epoch_id)

    _run(files.writeStream.foreachBatch(load), checkpoint, available_now=True)


def read_trips(spark: SparkSession, table: str) -> DataFrame:
    return _read_or_empty(spark, table, TRIPS_SCHEMA).drop("epoch")


def stream_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed trips of all uploaded CSV files, loaded as they land."""
    root = run_folder(spark, "stream_csv_uploads")
    land_files(csv_uploads(spark, data_dir), root)
    load_files(spark, f"{root}/{UPLOAD_ZONE}", f"{root}/trips", f"{root}/checkpoint")
    return read_trips(spark, f"{root}/trips")
