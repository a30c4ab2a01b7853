"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("lb_log_lines", "lb_log_files", "session_history", "load_balancers", "events")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, folder: str, sql: str) -> tuple[bool, str]:
    """True when the DataFrame and the SQL give the same column names and the same multiset of rows."""
    cols, expected = duckdb_rows(folder, sql)
    got = df.collect()
    if list(df.columns) != cols:
        return False, f"columns differ: {df.columns} vs {cols}"
    a = Counter(tuple(_norm(x) for x in r) for r in got)
    b = Counter(tuple(_norm(x) for x in r) for r in expected)
    if a == b:
        return True, f"{len(got)} rows match"
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, f"{len(got)} vs {len(expected)} rows; spark-only {only_a}; sql-only {only_b}"
