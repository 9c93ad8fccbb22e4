"""Run a job and its SQL statement over one data folder and compare rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["train_log", "test_log", "item_metadata", "submission_template"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duckdb_rows(data_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    got_cols = rel.columns
    rows = rel.fetchall()
    idx = [got_cols.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def _same(a, b, tol):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)):
            if abs(x - y) > tol * max(1.0, abs(y)):
                return False
        elif isinstance(y, float) and isinstance(x, int):
            if abs(x - y) > tol * max(1.0, abs(y)):
                return False
        elif x != y:
            return False
    return True
