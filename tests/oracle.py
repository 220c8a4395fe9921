"""Compare Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

RAW_TABLES = ["raw_customers", "raw_orders", "raw_items", "raw_products",
              "raw_stores", "raw_supplies", "ticket_feed"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = Path(sf_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, repr(type(x).__name__), repr(x) if not isinstance(x, float) else f"{x:.6g}")
                 for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, columns=None):
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    g = sorted(got, key=_sort_key)
    w = sorted(want, key=_sort_key)
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]} (columns {columns})"


def assert_matches_sql(df, sql: str, sf_dir: str):
    con = duck(sf_dir)
    want_cur = con.execute(sql)
    names = [d[0] for d in want_cur.description]
    want = [tuple(_norm(v) for v in r) for r in want_cur.fetchall()]
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    assert_same_rows(rows_of_spark(df), want, names)
