"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        if v and isinstance(v[0], tuple):
            return tuple(sorted(v))
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df, columns=None):
    columns = columns or df.columns
    rows = []
    for r in df.select(*columns).collect():
        rows.append(tuple(_norm(v.asDict() if hasattr(v, "asDict") else v) for v in r))
    return rows


def duck_rows(con, sql: str, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns] if columns else list(range(len(names)))
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(got, want, rel_tol: float = 1e-9, label: str = ""):
    """Multiset equality; floats equal within ``rel_tol``."""
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    assert len(g) == len(w), f"{label}: {len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), f"{label}: {a} != {b}"
            else:
                assert x == y, f"{label}: {a} != {b}"
