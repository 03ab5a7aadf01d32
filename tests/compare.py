"""Comparing result rows from two engines: order-insensitive, with a
relative tolerance on floating-point values and NaN equal to NaN."""

from __future__ import annotations

import datetime
import math

import duckdb


def _plain(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _key(row):
    return tuple("<float>" if isinstance(v, float) else repr(v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def same_rows(got, expected, rel=1e-9) -> tuple[bool, str]:
    """True when both row lists hold the same rows, in any order."""
    a = sorted((tuple(_plain(v) for v in r) for r in got), key=lambda r: (_key(r), repr(r)))
    b = sorted((tuple(_plain(v) for v in r) for r in expected), key=lambda r: (_key(r), repr(r)))
    if len(a) != len(b):
        return False, f"{len(a)} rows vs {len(b)} expected"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return False, f"row {x} vs expected {y}"
    return True, ""


def duckdb_rows(sql: str, folder: str, tables=("order_lines", "feed_lines", "topic_messages")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()
