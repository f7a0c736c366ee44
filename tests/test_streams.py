"""Streams over files with unusual landing times. The lines are made up for the tests."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripwright.functions import naming
from tripwright.operators import landing
from tripwright.sources import raw_files
from tripwright.sources.tables import RAW_TEXT_COLUMNS

DAY = 86400
CELLS = ("2022-03-01", "Bus", "Route_1", "08:10", "08:30", "4", "Station_1", "Station_2", "5")


def land(root, name, lines, days_ago):
    """Writes a landed file of equal lines, stamped some days ago."""
    folder = f"{root}/fd1/{name}"
    os.makedirs(folder, exist_ok=True)
    columns = {c: [v] * lines for c, v in zip(RAW_TEXT_COLUMNS, CELLS)}
    source = f"raw/fd1/rawTransportDataOf_{name}.csv"
    table = pa.table({"source_file": [source] * lines, "line_no": pa.array(range(2, lines + 2), pa.int32()), **columns})
    pq.write_table(table, f"{folder}/lines.parquet")
    stamp = time.time() - days_ago * DAY
    os.utime(f"{folder}/lines.parquet", (stamp, stamp))


def test_files_in_folders_with_unusual_names_keep_their_lines(spark, tmp_path):
    for folder in ("fd 1", "a+b", "50%25 é"):
        os.makedirs(f"{tmp_path}/raw/{folder}")
        with open(f"{tmp_path}/raw/{folder}/rawTransportDataOf_2022_03.csv", "w") as f:
            f.write("\n".join(",".join(r) for r in [RAW_TEXT_COLUMNS, CELLS, CELLS]))
    lines = raw_files.read_trip_lines(spark, f"{tmp_path}/raw").groupBy("source_file").count()
    listed = raw_files.list_zone(spark, f"{tmp_path}/raw").select(F.col("path").alias("source_file"))
    assert [r["count"] for r in listed.join(lines, "source_file", "left").collect()] == [2, 2, 2]


def test_late_files_are_told_by_instant_not_by_wall_clock(spark):
    """On 6 November 2022 the hour from 1:00 came twice in New York."""
    before = spark.conf.get("spark.sql.session.timeZone")
    rows = [("2022_03", 1667712600), ("2022_02", 1667714400), ("2022_01", 1667712000)]
    listing = spark.createDataFrame([(f"raw/fd1/rawTransportDataOf_{m}.csv", f"rawTransportDataOf_{m}.csv", 1, t) for m, t in rows], "path string, name string, size_bytes long, t long")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        late = landing.late_arriving(landing.trip_batches(listing.withColumn("modified_at", F.timestamp_seconds("t")), naming.RAW_ZONE))
        assert [(r.month_key[-2:], r.overtaken_by) for r in late.collect()] == [("02", 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
