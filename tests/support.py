"""Helpers for comparing Spark results with DuckDB reference SQL and with hand-built rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import Row

def normalize(value):
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else "NaN"
    if isinstance(value, dt.datetime):
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def rows_of_spark(df) -> Counter:
    return Counter(normalize(r) for r in df.collect())


def duck_connection(location: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(location):
        table, kind = os.path.splitext(name)
        path = os.path.join(location, name)
        if kind == ".parquet" and os.path.isfile(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of_duck(sql: str, location: str) -> tuple[list[str], Counter]:
    con = duck_connection(location)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(normalize(tuple(r)) for r in cur.fetchall())


def assert_matches_sql(df, sql: str, location: str):
    names, expected = rows_of_duck(sql, location)
    assert df.columns == names, (df.columns, names)
    actual = rows_of_spark(df)
    if actual != expected:
        missing = list((expected - actual).elements())[:5]
        extra = list((actual - expected).elements())[:5]
        raise AssertionError(
            f"{sum(actual.values())} rows vs {sum(expected.values())} expected;\n"
            f"missing e.g. {missing}\nunexpected e.g. {extra}")
