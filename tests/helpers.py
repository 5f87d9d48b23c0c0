"""Row comparison between Spark results and DuckDB or brute-force results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["subscribers", "catalogue", "watch_log", "search_log", "feed_lines"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 6):.6f}"))
        else:
            out.append((1, repr(v)))
    return out


def values_match(a, b, rel_tol: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_match(x, y, rel_tol, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, *, rel_tol: float = 1e-9, abs_tol: float = 1e-9, context: str = "") -> None:
    """Multiset equality of two row lists, floats compared with a tolerance."""
    left = sorted((tuple(normalize(v) for v in r) for r in actual), key=_sort_key)
    right = sorted((tuple(normalize(v) for v in r) for r in expected), key=_sort_key)
    assert len(left) == len(right), f"{context}: {len(left)} rows, expected {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if not values_match(a, b, rel_tol, abs_tol)]
    assert not bad, f"{context}: {len(bad)} rows differ, first: {bad[:3]}"
