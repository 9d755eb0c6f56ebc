"""Compare a Spark result with its DuckDB twin, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from folders import TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare(spark_df, con, sql: str, rel: float = 1e-9, show: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    cols = spark_df.columns
    left = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()), key=_key)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    right_rows = res.fetchall()
    problems = []
    if names != cols:
        problems.append(f"columns differ: spark={cols} sql={names}")
        return problems
    right = sorted((tuple(_norm(x) for x in r) for r in right_rows), key=_key)
    if len(left) != len(right):
        problems.append(f"row counts differ: spark={len(left)} sql={len(right)}")
    bad = 0
    for a, b in zip(left, right):
        if not all(_same(x, y, rel) for x, y in zip(a, b)):
            bad += 1
            if bad <= show:
                problems.append(f"spark={a}\n   sql={b}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
