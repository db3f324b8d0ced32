"""Compare a Spark result with reference rows as multisets, numbers within a tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("price_lines", "ticker_lists", "rec_requests", "forecast_docs")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def sort_key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else round(x, 4)) for x in row)


def assert_rows_match(actual, expected, rel: float = 1e-9, abs_: float = 1e-9, key=None):
    """``actual``/``expected``: lists of tuples in the same column order."""
    a = [tuple(_norm(x) for x in r) for r in actual]
    e = [tuple(_norm(x) for x in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    k = key or sort_key
    a.sort(key=k)
    e.sort(key=k)
    for ra, re_ in zip(a, e):
        assert all(_close(x, y, rel, abs_) for x, y in zip(ra, re_)), f"{ra} != {re_}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()
