"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("observations", "panels", "feed_batches", "series_catalog")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(
        a, (float, int)
    ):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6e}")
                 for v in row)


def assert_same_rows(left, right, ordered: bool = False, rel: float = 1e-9) -> None:
    """Same columns and the same rows as multisets (or in order), floats within ``rel``."""
    lcols, lrows = left
    rcols, rrows = right
    assert lcols == rcols, f"columns differ: {lcols} != {rcols}"
    assert len(lrows) == len(rrows), f"row counts differ: {len(lrows)} != {len(rrows)}"
    if not ordered:
        lrows = sorted(lrows, key=_key)
        rrows = sorted(rrows, key=_key)
    for i, (a, b) in enumerate(zip(lrows, rrows)):
        ok = len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
        assert ok, f"row {i} differs:\n  spark: {a}\n  sql:   {b}"
