"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def _close(a, b, rel=1e-7):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b), 1e-300)
    return a == b


def _skeleton(row):
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def _tolerant_equal(g, w) -> bool:
    """Equal as bags when floats may differ in their last bits (summation order)."""
    groups = {}
    for row, n in g.items():
        groups.setdefault(_skeleton(row), [[], []])[0].extend([row] * n)
    for row, n in w.items():
        groups.setdefault(_skeleton(row), [[], []])[1].extend([row] * n)
    for gs, ws in groups.values():
        if len(gs) != len(ws):
            return False
        left = sorted(gs, key=repr)
        right = list(ws)
        for row in left:
            hit = next((i for i, r in enumerate(right) if all(_close(a, b) for a, b in zip(row, r))), None)
            if hit is None:
                return False
            right.pop(hit)
    return True


def assert_same_bag(got, want, label=""):
    g, w = as_bag(got), as_bag(want)
    if g != w and not _tolerant_equal(g, w):
        extra = list((g - w).items())[:5]
        missing = list((w - g).items())[:5]
        raise AssertionError(f"{label}: {sum(g.values())} rows vs {sum(w.values())}; extra {extra}; missing {missing}")


def duckdb_rows(tables_dir: str, sql: str, tables=None):
    import os

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = tables or [f[: -len(".parquet")] for f in os.listdir(tables_dir) if f.endswith(".parquet")]
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
    return con.execute(sql).fetchall()
