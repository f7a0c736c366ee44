"""A small landing zone built by the tests: five monthly batches of one feed,
a header-only batch and two decoys. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tripwright.sources.tables import LISTING_SCHEMA, TRIP_RECORDS_SCHEMA

FEED = "fd09999"
MONTHS = ["1995_01", "1995_02", "1995_03", "1995_04", "1995_05"]


def batch_path(month: str) -> str:
    return f"raw/{FEED}/rawTransportDataOf_{month}.csv"


def outputs_of(month: str) -> list[str]:
    stem = f"TransportDataOf_{month}"
    return [
        f"processed/transport/{FEED}/{stem}_processed.csv",
        f"processed/peakhours/{FEED}/peakhour{stem}_processed.csv",
        f"processed/routes/{FEED}/routes{stem}_processed.csv",
    ]


def trip_rows() -> list[tuple]:
    rows = []
    for i, month in enumerate(MONTHS):
        y, m = month.split("_")
        path = batch_path(month)
        rows += [
            (path, 2, f"{y}-{m}-01", "Bus", "Route_1", "08:00", "08:30", "10", "Station_1", "Station_2", "0"),
            (path, 3, f"{y}-{m}-02", " tram", "Route_1 ", "22:50", "24:10", "20", "Station_2", "Station_3", "21"),
            (path, 4, f"{y}-{m}-02", "Metro", "Route_2", "22:59", "26:14", str(30 + i), "Station_3", "Station_1", "75"),
            (path, 5, f"{y}-{m}-03", "", None, "", "12:00", " 45", "Station_4", None, "n/a"),
            (path, 6, f"{y}-{m}-03", "", None, "", "12:00", " 45", "Station_4", None, "n/a"),
        ]
    return rows


def listing_rows(header_only: bool = False) -> list[tuple]:
    t0 = dt.datetime(1995, 2, 1, 6, 0)
    rows = [(batch_path(m), batch_path(m).rsplit("/", 1)[1], 500, t0 + dt.timedelta(days=31 * i)) for i, m in enumerate(MONTHS)]
    rows += [("raw/notes.txt", "notes.txt", 20, t0), ("raw/x.CSV", "x.CSV", 300, t0)]
    if header_only:
        rows.append((batch_path("1995_06"), "rawTransportDataOf_1995_06.csv", 120, t0 + dt.timedelta(days=200)))
    return rows


def write_zone(spark, folder: str, processed: list[str] = (), header_only: bool = False) -> str:
    spark.createDataFrame(trip_rows(), TRIP_RECORDS_SCHEMA).write.parquet(f"{folder}/trip_records.parquet")
    spark.createDataFrame(listing_rows(header_only), LISTING_SCHEMA).write.parquet(f"{folder}/landing_files.parquet")
    t = dt.datetime(1995, 9, 1)
    done = [(p, p.rsplit("/", 1)[1], 100, t) for p in processed]
    spark.createDataFrame(done, LISTING_SCHEMA).write.parquet(f"{folder}/processed_files.parquet")
    spark.createDataFrame([], LISTING_SCHEMA).write.parquet(f"{folder}/archive_files.parquet")
    return folder
