"""The parsing rules on odd cells, one by one."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripwright.functions import naming, parsing

# Made-up raw cells with the expected parse.
NUMBERS = [(" 42", 42), ("-5", -5), ("12.0", None), ("n/a", None), ("", None), (None, None), ("+3", None),
           ("99999999999", None), ("7 ", 7), ("0", 0)]
DATES = [("2022-03-14", dt.date(2022, 3, 14)), ("2022/03/14", None), ("2022-02-30", None), ("N/A", None),
         ("", None), (None, None), ("31/12/2022", None), (" 2022-03-14", None), ("2022-3-14", None)]
CLOCKS = [("25:14", 1514), ("7:05", 425), ("07:05", 425), ("--:--", None), ("12:60", None), ("8h15", None),
          (" 09:30", None), ("07:5", None), ("", None), (None, None), ("26:14", 1574), ("00:00", 0)]


@pytest.mark.parametrize("fn,cases,kind", [
    (parsing.whole_number, NUMBERS, "int"),
    (parsing.service_date, DATES, "date"),
    (parsing.clock_minutes, CLOCKS, "int"),
])
def test_rule(spark, fn, cases, kind):
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(fn("t")).collect()]
    assert got == [e for _, e in cases]


def test_format_clock_pads_and_keeps_late_hours(spark):
    df = spark.createDataFrame([(425,), (1514,), (0,), (None,)], "m int")
    assert [r[0] for r in df.select(parsing.format_clock("m")).collect()] == ["07:05", "25:14", "00:00", None]


def test_names(spark):
    rows = [("raw/fd00012/rawTransportDataOf_2021_01.csv", "rawTransportDataOf_2021_01.csv"),
            ("raw/x.csv", "x.csv"), ("raw/a/b/rawraw.v2.csv", "rawraw.v2.csv")]
    df = spark.createDataFrame(rows, "path string, name string")
    got = df.select(
        naming.feed_of("path", "name").alias("feed"),
        naming.batch_month("name").alias("month"),
        naming.batch_stem("name").alias("stem"),
        naming.report_name("name").alias("report"),
        naming.archive_path("path").alias("archive"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("fd00012", "2021_01", "TransportDataOf_2021_01", "rawTransportDataOf_2021_01",
         "archive/fd00012/rawTransportDataOf_2021_01.csv"),
        (None, None, "x", "x", "archive/x.csv"),
        ("a/b", None, "", "rawraw", "archive/a/b/rawraw.v2.csv"),
    ]
    assert df.where(naming.is_trip_batch(F.lit("x.CSV"))).count() == 0
