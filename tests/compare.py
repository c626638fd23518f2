"""Multiset comparison of a Spark result with rows from DuckDB or Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff(a, b, limit=5):
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b


def assert_same(spark_rows, other_rows, label=""):
    only_a, only_b = diff(spark_rows, other_rows)
    assert not only_a and not only_b, (
        f"{label}: {len(spark_rows)} vs {len(other_rows)} rows; only in result {only_a}; only in expected {only_b}"
    )
