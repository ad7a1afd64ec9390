"""Row-multiset comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "listing_snapshots", "listing_details", "listing_reviews", "incident_history", "incident_reports",
    "service_requests", "feed_files", "feed_manifest", "sentiment_lexicon",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(_norm(v))) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.datetime) or isinstance(b, dt.datetime):
        return str(a)[:19] == str(b)[:19]
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns):
    left = sorted([tuple(r) for r in spark_rows], key=_key)
    right = sorted([tuple(r) for r in duck_rows], key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(columns, a, b):
            assert _same(x, y), f"row {i} column {c}: spark {a!r} vs reference {b!r}"
