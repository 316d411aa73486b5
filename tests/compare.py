"""Bag-of-rows comparison between a Spark DataFrame and a DuckDB statement,
on native Python values from both engines."""

from __future__ import annotations

import datetime
import math

import duckdb
from pyspark.sql import DataFrame

SOURCE_TABLES = (
    "web_order_lines",
    "web_order_history",
    "holdout_lines",
    "product_export",
    "newsletter_subscribers",
    "pos_transactions",
    "embeddings",
)


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row: tuple) -> tuple:
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, float):
            out.append((1, round(x, 6)))
        elif isinstance(x, (int, bool)):
            out.append((1, float(x)))
        else:
            out.append((2, str(x)))
    return tuple(out)


def _same_value(x, y, rel: float) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same_value(a, b, rel) for a, b in zip(x, y))
    if isinstance(x, datetime.date) and isinstance(y, datetime.date):
        return str(x)[:10] == str(y)[:10] if type(x) is not type(y) else x == y
    return x == y


def same_bag(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> tuple[bool, str]:
    """True when the Spark rows and the SQL rows are the same bag (floats
    compared with a relative tolerance, columns by name and order)."""
    res = con.execute(sql)
    ref_cols = [d[0] for d in res.description]
    ref = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    if df.columns != ref_cols:
        return False, f"columns differ: {df.columns} vs {ref_cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    if len(got) != len(ref):
        return False, f"row counts differ: {len(got)} vs {len(ref)}"
    a, b = sorted(got, key=_sort_key), sorted(ref, key=_sort_key)
    for ra, rb in zip(a, b):
        if not all(_same_value(x, y, rel) for x, y in zip(ra, rb)):
            return False, f"row differs: {ra} vs {rb}"
    return True, f"{len(a)} rows equal"
