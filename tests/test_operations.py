"""Planning reports on hand-worked trips, made up for the tests, and fleets against every possible plan."""

import datetime as dt
import itertools
import random

import pytest

from tripwright import session

FILE = "raw/fd1/rawTransportDataOf_2021_01.csv"


def clock(hour, minute=0, day=5):
    return dt.datetime(2021, 1, day, hour, minute)


DAY = [(1, "R", "Station_1", "06:00", "B", "09:00"), (2, "S", "B", "09:30", "C", "10:30")]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_more_rows_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    assert session.gathered(spark.range(1000), "id").rdd.getNumPartitions() == 100
