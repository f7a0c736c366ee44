"""Reading a landing zone of real CSV files into the landing-zone tables."""

import os
import tempfile

from pyspark.sql import functions as F

from tests import landing_fixture as fx
from tripwright.sources.raw_files import list_zone, read_trip_lines
from tripwright.sources.tables import RAW_TEXT_COLUMNS

HEADER = ",".join(RAW_TEXT_COLUMNS)


def _cell(v):
    return "" if v is None else (f'"{v}"' if v == "" else v)


def _write_zone(folder):
    raw = f"{folder}/raw"
    os.makedirs(f"{raw}/{fx.FEED}")
    by_file = {}
    for row in fx.trip_rows():
        by_file.setdefault(row[0], []).append(row)
    for path, rows in by_file.items():
        with open(f"{folder}/{path}", "w") as f:
            f.write(HEADER + "\n")
            for row in sorted(rows, key=lambda r: r[1]):
                f.write(",".join(_cell(v) for v in row[2:]) + "\n")
    open(f"{raw}/{fx.FEED}/empty_upload.csv", "w").close()
    with open(f"{raw}/{fx.FEED}/rawTransportDataOf_1995_06.csv", "w") as f:
        f.write(HEADER + "\n")
    with open(f"{raw}/notes.txt", "w") as f:
        f.write("made-up note\n")
    return raw


def test_listing_keeps_zero_byte_uploads_and_decoys(spark):
    raw = _write_zone(tempfile.mkdtemp(prefix="tw-files-"))
    listing = {r.path: r.size_bytes for r in list_zone(spark, raw).collect()}
    assert listing[f"raw/{fx.FEED}/empty_upload.csv"] == 0
    assert "raw/notes.txt" in listing
    assert fx.batch_path("1995_01") in listing and len(listing) == 8


def test_read_lines_match_the_written_rows(spark):
    raw = _write_zone(tempfile.mkdtemp(prefix="tw-files-"))
    got = read_trip_lines(spark, raw)
    expected = spark.createDataFrame(fx.trip_rows(), got.schema)
    # CSV cannot tell an empty cell from a missing one on read; compare that way.
    blank = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in RAW_TEXT_COLUMNS]
    a = got.select("source_file", "line_no", *blank)
    b = expected.select("source_file", "line_no", *blank)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_line_numbers_follow_file_order_across_blocks(spark):
    folder = tempfile.mkdtemp(prefix="tw-files-")
    os.makedirs(f"{folder}/raw/fd1")
    path = f"{folder}/raw/fd1/rawTransportDataOf_2021_01.csv"
    with open(path, "w") as f:
        f.write(HEADER + "\n")
        for i in range(20000):
            f.write(f"2021-01-01,Bus,Route_{i},08:00,08:30,{i},Station_1,Station_2,0\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = read_trip_lines(spark, f"{folder}/raw")
        assert rows.count() == 20000
        assert rows.where(F.col("line_no") != F.col("Passengers").cast("int") + 2).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_files_in_hidden_folders_are_no_batches(spark, tmp_path):
    """No scan reads them, so they must not be taken for batches without lines."""
    for folder in ("fd1", "_unfinished"):
        os.makedirs(f"{tmp_path}/raw/{folder}")
        with open(f"{tmp_path}/raw/{folder}/rawTransportDataOf_2022_03.csv", "w") as f:
            f.write(HEADER + "\n")
    assert [r.path for r in list_zone(spark, f"{tmp_path}/raw").collect()] == ["raw/fd1/rawTransportDataOf_2022_03.csv"]
