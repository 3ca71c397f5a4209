"""Helpers that run reference SQL in DuckDB and compare it with Spark results."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

RAW_TABLES = [
    "weblog_lines",
    "corpus_lines",
    "star_lines",
    "meter_lines",
    "census_lines",
    "rating_lines",
    "title_lines",
]


def data_dir(scale: str) -> str:
    """Folder of the test tables at ``scale`` (for example ``sf0.01`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "" if math.isnan(v) else f"{v:.6e}")
        return (1, repr(v))

    return tuple(k(v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_rows, spark_cols, ref_rows, ref_cols) -> str | None:
    """None when both results hold the same rows (any order, floats approximately); else a message."""
    if list(spark_cols) != list(ref_cols):
        return f"columns differ: {spark_cols} vs {ref_cols}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_sort_key)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if not all(_close(p, q) for p, q in zip(x, y)):
            return f"first differing row: {x} vs {y}"
    return None
