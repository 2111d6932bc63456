"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duckdb_rows(folder: str, sql: str, tables=("bar_feed", "listings", "feed_lines")):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.sql(sql).fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in spark: {only_a}\nonly in sql: {only_b}"


def same_rows(a, b) -> bool:
    """Whether two lists hold the same rows, fractions compared to nine digits and all other values exactly."""

    def ordered(rows):
        parts = [([_norm(x) for x in r if not isinstance(x, float)], [x for x in r if isinstance(x, float)]) for r in rows]
        return sorted(parts, key=repr)

    a, b = ordered(a), ordered(b)
    return len(a) == len(b) and all(
        x == y and len(f) == len(g) and all(math.isclose(v, w, rel_tol=1e-9) for v, w in zip(f, g, strict=True))
        for (x, f), (y, g) in zip(a, b, strict=True)
    )
