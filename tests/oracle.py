"""Helpers that compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{tables_dir}/{f}'")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _same(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def sorted_rows(records):
    rows = [tuple(_norm(x) for x in r) for r in records]
    return sorted(rows, key=lambda r: repr(_coarse(r)))


def assert_same_rows(got, expected, rel=1e-9):
    a, b = sorted_rows(got), sorted_rows(expected)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    bad = [(x, y) for x, y in zip(a, b) if not _same(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
