"""Compare a Spark result with a DuckDB statement of the same result.

Rows are compared as multisets. Doubles are compared with a small relative
tolerance; decimals, integers, text, dates and booleans exactly.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from harbourline.sources.raw import BOOKINGS, RAW_TABLES


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_connection(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in [*RAW_TABLES, BOOKINGS]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{raw_dir}/{table}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple(("float",) if isinstance(x, tuple) and x[:1] == ("f",) else x for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, tuple) and a[:1] == ("f",) and isinstance(b, tuple) and b[:1] == ("f",):
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is y
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(float(v) if isinstance(v, float) else v) for v in r) for r in con.execute(sql).fetchall()]


def diff_multisets(left, right, limit=5):
    """Return a description of differences, or '' when the multisets match."""
    if len(left) != len(right):
        return f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    lk = Counter(_key(r) for r in left)
    rk = Counter(_key(r) for r in right)
    if lk != rk:
        only_l = list((lk - rk).elements())[:limit]
        only_r = list((rk - lk).elements())[:limit]
        return f"rows differ: spark only {only_l}; duckdb only {only_r}"
    # Same exact parts: match float columns within groups of equal exact parts.
    groups = {}
    for r in right:
        groups.setdefault(_key(r), []).append(r)
    for r in left:
        cands = groups[_key(r)]
        for i, c in enumerate(cands):
            if all(_close(a, b) for a, b in zip(r, c)):
                cands.pop(i)
                break
        else:
            return f"float values differ for row {r} (candidates {cands[:3]})"
    return ""
