"""Comparing a Spark result with rows from DuckDB reference SQL.

Rows are compared as multisets. Decimals and floats compare within a small
tolerance (float sums depend on summation order), timestamps as naive UTC,
and nested rows, structs and lists element by element.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = (
    "odds_polls", "score_polls", "coupons", "bet_ledger", "cash_movements", "dashboard_snapshots",
    "league_catalog", "tracked_leagues", "league_aliases", "country_rules",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float, int)):
        return float(v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    def k(x):
        if x is None:
            return (0, "")
        if isinstance(x, float):
            return (1, f"{round(x, 4):.4f}")
        return (2, repr(x))
    return tuple(k(x) for x in row)


def close(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two row lists as readable lines (empty when equal)."""
    left = sorted((norm(tuple(r)) for r in spark_rows), key=_key)
    right = sorted((norm(tuple(r)) for r in duck_rows), key=_key)
    out = []
    if len(left) != len(right):
        out.append(f"row counts differ: spark {len(left)} vs sql {len(right)}")
    for a, b in zip(left, right):
        if not close(a, b):
            out.append(f"spark {a}\n   sql {b}")
            if len(out) >= limit:
                break
    return out
