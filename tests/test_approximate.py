"""Approximate jobs stay within their stated error against exact answers."""

import math
import os
from collections import defaultdict

import duckdb
import pytest

from tripwright.plans import approximate
from tests.compare import assert_matches

FOLDERS = ["sf0.001", "odd"]


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW trip_records AS SELECT * FROM read_parquet('{data_dir}/trip_records.parquet')")
    return con.execute(sql).fetchall()


PARSED = r"""SELECT Route, DepartureStation, ArrivalStation,
  TRY_CAST(NULLIF(regexp_extract(Delay, '^\s*(-?[0-9]+)\s*$', 1), '') AS INTEGER) AS dly,
  TRY_CAST(NULLIF(regexp_extract(Passengers, '^\s*(-?[0-9]+)\s*$', 1), '') AS INTEGER) AS pax,
  CASE WHEN regexp_full_match(DepartureTime, '[0-9]{1,2}:[0-5][0-9]') THEN
    (CAST(split_part(DepartureTime, ':', 1) AS INTEGER) * 60 + CAST(split_part(DepartureTime, ':', 2) AS INTEGER)) // 60 % 24
  END AS hour
FROM trip_records"""


def _within(values, v, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    first = values.index(v) + 1
    last = n - values[::-1].index(v)
    return first <= target + tol and last >= target - tol


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = defaultdict(list)
    for route, dly in _duck(data_dir, f"SELECT Route, dly FROM ({PARSED}) WHERE Route IS NOT NULL AND dly IS NOT NULL"):
        exact[route].append(dly)
    got = approximate.approx_delay_quantiles_by_route(spark, data_dir).collect()
    assert {r.Route for r in got} == set(exact)
    for r in got:
        assert r.timed == len(exact[r.Route])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within(exact[r.Route], v, q), (r.Route, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_passenger_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = defaultdict(list)
    for hour, pax in _duck(data_dir, f"SELECT hour, pax FROM ({PARSED}) WHERE hour IS NOT NULL AND pax IS NOT NULL"):
        exact[hour].append(pax)
    got = approximate.approx_passenger_quantiles_by_hour(spark, data_dir).collect()
    assert {r.hour for r in got} == set(exact)
    for r in got:
        assert r.lines == len(exact[r.hour])
        assert _within(exact[r.hour], r.p50, 0.5)
        assert _within(exact[r.hour], r.p90, 0.9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_pairs_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = dict(
        (route, (lines, pairs))
        for route, lines, pairs in _duck(
            data_dir,
            """SELECT Route, count(*), count(DISTINCT (DepartureStation, ArrivalStation)) FROM trip_records
               WHERE Route IS NOT NULL AND DepartureStation IS NOT NULL AND ArrivalStation IS NOT NULL GROUP BY 1""",
        )
    )
    got = approximate.approx_distinct_station_pairs_by_route(spark, data_dir).collect()
    assert {r.Route for r in got} == set(exact)
    for r in got:
        lines, pairs = exact[r.Route]
        assert r.lines == lines
        assert abs(r.est_pairs - pairs) <= 0.05 * pairs


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_station_pairs_are_exact(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_matches(
        approximate.approx_top_station_pairs(spark, data_dir), data_dir, approximate.APPROX_TOP_STATION_PAIRS_SQL
    )
