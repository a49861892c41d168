"""Helpers to compare Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = ["feed_records", "stored_articles", "batch_control", "daily_control", "view_rules"]


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> Counter:
    return Counter(norm(r) for r in df.collect())


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(norm(r) for r in cur.fetchall())


def unmatched(got: Counter, expected: Counter) -> tuple[list, list]:
    """Rows on one side only; doubles may differ by a billionth of themselves,
    as sums depend on the order of their terms."""
    missing, extra = list((expected - got).elements()), list((got - expected).elements())
    for row in list(missing):
        near = next((e for e in extra if _close(row, e)), None)
        if near is not None:
            missing.remove(row)
            extra.remove(near)
    return missing, extra


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=3e-9)
    return a == b
