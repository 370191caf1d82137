"""Bag comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["scan_runs", "tracked_orgs", "request_attempts", "api_pages", "repo_snapshots"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in row) for row in df.collect()]


def duck_rows(con, sql: str):
    return [tuple(norm(x) for x in row) for row in con.execute(sql).fetchall()]


def assert_same_bag(spark_df, data_dir: str, sql: str, columns=None):
    con = duck(data_dir)
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    expected = [tuple(norm(x) for x in row) for row in rel.fetchall()]
    if columns is not None:
        assert spark_df.columns == list(columns)
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    got = spark_rows(spark_df)
    cg, ce = Counter(got), Counter(expected)
    if cg != ce:
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
