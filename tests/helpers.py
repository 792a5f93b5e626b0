"""Test helpers: run reference SQL in DuckDB and compare with Spark output."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else ((1, v) if isinstance(v, (int, float)) else (2, str(v)))
                 for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def compare_rows(got, want, tol: float = 1e-9, limit: int = 5):
    """Return '' when both lists of tuples hold the same multiset of rows."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    if len(g) != len(w):
        return f"row count {len(g)} != {len(w)}"
    bad = []
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y, tol) for x, y in zip(a, b)):
            bad.append((a, b))
            if len(bad) >= limit:
                break
    return "" if not bad else "mismatches: " + "; ".join(f"{a} != {b}" for a, b in bad)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str):
    return [tuple(r) for r in con.execute(sql).fetchall()]
