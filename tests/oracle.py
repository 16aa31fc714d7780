"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("box_lines", "boxscore_docs", "schedule_docs", "scoreboard_docs", "teams",
          "forecast_log", "win_calls")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, tol_digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, tol_digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        # A struct compares as its (field, value) pairs, like a DuckDB struct.
        return tuple(sorted((str(k), _norm(x, tol_digits)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, tol_digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, tol_digits) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def spark_rows(df: DataFrame, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(x, digits) for x in r) for r in cur.fetchall()]


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x).__name__), x if x is not None else 0)
                 if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def assert_same(df: DataFrame, con, sql: str, digits: int = 6) -> None:
    """Same columns, same multiset of rows (floats compared at ``digits`` decimals)."""
    names, expected = duck_rows(con, sql, digits)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df, digits)
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_key)
    expected.sort(key=_key)
    mismatches = [(g, e) for g, e in zip(got, expected) if not _close(g, e, digits)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"


def _close(a, b, digits):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(float(a) - float(b)) <= 10 ** (-digits + 1) * max(1.0, abs(float(b)))
    return a == b
