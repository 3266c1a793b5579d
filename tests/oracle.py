"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = ["retail_events", "coin_snapshot_files", "council_lists", "area_prices", "area_volumes",
          "movies", "viewers", "watch_history", "movie_ratings", "customer_profiles",
          "lookup_requests", "enrollments", "embeddings"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), digits)
    return v


def rows_of(spark_df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in spark_df.collect())


def duck_rows(tables_dir: str, sql: str, digits: int = 6) -> Counter:
    con = duck(tables_dir)
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def assert_same(spark_df, tables_dir: str, sql: str, digits: int = 6) -> None:
    got = rows_of(spark_df, digits)
    want = duck_rows(tables_dir, sql, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                             f"extra={extra} missing={missing}")
