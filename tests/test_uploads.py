"""Uploaded CSV files, made up for the tests, through the whole job and through the stream."""

import csv
import datetime as dt
import io
import os
import tempfile

import pytest

from tripwright.plans import uploads
from tripwright.sources.tables import RAW_TEXT_COLUMNS
from tripwright.streaming import uploads as stream

PLAIN = ",".join(RAW_TEXT_COLUMNS)
MIXED = "Delay,Operator,Route,Date,DepartureTime,ArrivalTime,DepartureStation,ArrivalStation,TransportType,Passengers"
FILES = {
    "uploads/gare 100% é/rawTransportDataOf_2022_04.csv": f"{PLAIN}\n2022-04-01,Bus,Route_1,08:00,08:30,10,Station_1,Station_2,0\n2022-04-01,Bus,Route_1,09:00,24:30,12.0,Station_1,Station_2,N/A\n",
    "uploads/gare 100% é/rawTransportDataOf_2022_05.csv": f"\n{MIXED}\r\n7,Op,Route_2,2022-05-02,10:00,10:20,\"Quay, north\",Station_3,Tram,5\r\n\r\n,Op,,N/A,10:00,,Station_1,Station_3,Tram,5.5\r\n",
    "uploads/a+b/rawTransportDataOf_2022_04.csv": f"{PLAIN}\n",
    "uploads/a+b/rawTransportDataOf_2022_05.csv": f"{PLAIN}\n2022-05-01,Metro,Route_9,22:50,25:10,7,Station_1,Station_2,-3",
}


def table(spark, paths):
    rows = [(p, dt.datetime(2022, 6, 1 + i), FILES[p]) for i, p in enumerate(paths)]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, content string")


def plain_rows(path):
    lines = [line for line in FILES[path].replace("\r", "").split("\n") if line.strip()]
    return list(csv.DictReader(io.StringIO("\n".join(lines))))


def test_whole_job(spark):
    root = tempfile.mkdtemp(prefix="tw-uploads-")
    zones = {r.path: (r.zone, r.data_rows) for r in uploads.run_uploads(table(spark, FILES), root).collect()}
    oldest = min(FILES, key=str.encode)
    expected = {oldest.replace("uploads/", "archive/"): ("archive", len(plain_rows(oldest)))}
    for path in FILES:
        rows, (_, folder, name) = plain_rows(path), path.split("/")
        if path != oldest:
            expected[path] = ("raw", len(rows))
        stem = name[3:-4]
        # Compat hours: 24:30 counts to hour 0, 25:10 too, and a missing arrival has none.
        hours = {r["ArrivalTime"].split(":")[0].replace("24", "0").replace("25", "0") for r in rows}
        for zone, prefix, n in (("transport", "", len(rows)), ("peakhours", "peakhour", len(hours)), ("routes", "routes", len({r["Route"] for r in rows}))):
            expected[f"processed/{zone}/{folder}/{prefix}{stem}_processed.csv"] = (zone, n)
    assert zones == expected
    assert not os.path.exists(f"{root}/{oldest}")


def test_damaged_archive_copy_keeps_the_file(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="tw-uploads-")
    path = next(iter(FILES))
    uploads.land_files(table(spark, [path]), root)
    whole = uploads._line_sums
    monkeypatch.setattr(uploads, "_line_sums", lambda s, p: (0,) if "/archive/" in p else whole(s, p))
    with pytest.raises(uploads.ArchiveCheckFailed):
        uploads.archive_file(spark, root, path)
    assert os.path.getsize(f"{root}/{path}") == len(FILES[path].encode())


def test_stream_reads_each_file_once(spark):
    """A restart goes on with late files and leaves files alone that were sent again."""
    root = tempfile.mkdtemp(prefix="tw-uploads-")
    paths = list(FILES)
    load = lambda: stream.load_files(spark, f"{root}/uploads", f"{root}/trips", f"{root}/checkpoint", files_per_trigger=1)
    uploads.land_files(table(spark, paths[2:]), root)
    load()
    uploads.land_files(table(spark, paths[:2]), root)
    os.utime(f"{root}/{paths[0]}", (0, 86400 * 365))
    with open(f"{root}/{paths[3]}", "a") as f:
        f.write("\n2022-05-09,Metro,Route_9,22:50,25:10,7,Station_1,Station_2,-3\n")
    load()
    day = lambda m, d: dt.date(2022, m, d)
    expected = [
        (paths[0], day(4, 1), "Bus", "Route_1", "08:00", "08:30", 10, "Station_1", "Station_2", 0),
        (paths[0], day(4, 1), "Bus", "Route_1", "09:00", "24:30", 12, "Station_1", "Station_2", None),
        (paths[1], day(5, 2), "Tram", "Route_2", "10:00", "10:20", 5, "Quay, north", "Station_3", 7),
        (paths[1], None, "Tram", None, "10:00", None, None, "Station_1", "Station_3", None),
        (paths[3], day(5, 1), "Metro", "Route_9", "22:50", "25:10", 7, "Station_1", "Station_2", -3),
    ]
    got = stream.read_trips(spark, f"{root}/trips").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
