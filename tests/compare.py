"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((x is None, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df, con, sql, ordered: bool = False):
    """The Spark DataFrame and the DuckDB query give the same columns and rows."""
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
