"""Bag comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import Row


def normalize(v):
    if isinstance(v, Row):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def duckdb_rows(tables_dir: str, sql: str, stored: dict[str, str] | None = None):
    """``stored`` names further Parquet files that the statement may read, by table name."""
    con = duckdb.connect()
    for t in ("flight_records", "feed_records", "feed_pages", "flight_stream", "airlines", "airports"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    for t, path in (stored or {}).items():
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_bag(spark_df, tables_dir: str, sql: str, stored: dict[str, str] | None = None) -> None:
    cols, expected = duckdb_rows(tables_dir, sql, stored)
    assert spark_df.columns == list(cols), (spark_df.columns, cols)
    got = sorted((normalize(r) for r in spark_df.collect()), key=_key)
    want = sorted((normalize(r) for r in expected), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b
