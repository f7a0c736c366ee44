"""Comparing a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("trip_records", "landing_files", "processed_files", "archive_files")

DUCK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "TIMESTAMP": "timestamp",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
}


def duck_result(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    types = [DUCK_TYPES.get(str(d[1]), str(d[1])) for d in cur.description]
    return cols, types, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("v", str(type(v).__name__), v)


def normalized_rows(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_matches(df, data_dir: str, sql: str):
    cols, types, expected = duck_result(data_dir, sql)
    assert df.columns == cols
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert spark_types == types, (spark_types, types)
    got = normalized_rows([tuple(r) for r in df.collect()])
    want = normalized_rows(expected)
    assert len(got) == len(want)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
