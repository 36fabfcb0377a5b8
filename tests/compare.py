"""Comparison of a Spark result with a DuckDB result as unordered multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def close(a, b, tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_rel, tol: float = 1e-7) -> None:
    """``spark_df`` and the DuckDB relation ``duck_rel`` hold the same rows, in any order."""
    assert spark_df.columns == duck_rel.columns, (spark_df.columns, duck_rel.columns)
    g, e = rows_of(spark_df.collect()), rows_of(duck_rel.fetchall())
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(g, e)):
        for c, a, b in zip(spark_df.columns, x, y):
            assert close(a, b, tol), f"row {i} column {c}: {a!r} != {b!r}\n{x}\n{y}"
