"""Helpers to compare a job's output with its reference SQL run in DuckDB.

Rows are compared as multisets after normalising values: timestamps to UTC
microseconds, arrays to tuples and floating-point numbers to a fixed precision.
"""

import datetime as dt
import math
import os
from collections import Counter

TABLES = (
    "view_log",
    "review_log",
    "review_labels",
    "log_lines",
    "catalog_rows",
    "item_dump",
    "ip_blocklist",
)


def duckdb_rows(root: str, sql: str):
    """Columns and rows of ``sql`` run by DuckDB over the tables under ``root``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return round(float(v), 9)
    except ImportError:
        pass
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def diff(spark_cols, spark_rows, ref_cols, ref_rows, limit: int = 5) -> str:
    """Empty when equal; otherwise a short description of the difference."""
    if list(spark_cols) != list(ref_cols):
        return f"columns differ: {list(spark_cols)} vs {list(ref_cols)}"
    a, b = normalise(spark_rows), normalise(ref_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"rows differ ({sum(a.values())} vs {sum(b.values())}): only in job {only_a}; only in SQL {only_b}"
