"""Multiset comparison of Spark rows with DuckDB rows, tolerant to float noise."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("transactions", "csv_feed", "json_messages", "rule_settings")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{round(v, 2):.2f}" if math.isfinite(v) else str(v))
    if isinstance(v, tuple):
        return (3, tuple(_key(x) for x in v))
    return (4, str(v))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def mismatch(spark_rows, duck_rows) -> str | None:
    """None when equal as multisets (floats within tolerance); else a short report."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: tuple(_key(v) for v in r))
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=lambda r: tuple(_key(v) for v in r))
    if len(a) != len(b):
        return f"spark {len(a)} rows, duckdb {len(b)} rows; first spark {a[:3]}; first duckdb {b[:3]}"
    bad = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    if not bad:
        return None
    return f"{len(bad)} of {len(a)} rows differ, e.g. spark {bad[0][0]} duckdb {bad[0][1]}"
