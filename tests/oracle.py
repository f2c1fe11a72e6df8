"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

DIGITS = 9


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, DIGITS) + 0.0)
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    return (5, str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def _close(a, b) -> bool:
    """Equal but for the last digit of a rounded sum."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    return a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) <= 2 * 10.0 ** -DIGITS)


def sql_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_views(data_dir)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(df, data_dir: str, sql: str) -> int:
    """Assert equal columns and equal multisets of rows; returns the row count."""
    cols, expected = sql_rows(data_dir, sql)
    assert list(df.columns) == list(cols), f"columns differ: {df.columns} vs {cols}"
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(expected)
    if len(got) != len(want) or not all(map(_close, got, want)):
        gs, ws = set(got), set(want)
        only_spark = [r for r in got if r not in ws][:5]
        only_sql = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only in Spark: {only_spark}; "
            f"only in SQL: {only_sql}")
    return len(got)
