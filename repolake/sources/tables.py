"""Readers of the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Each reader selects the declared columns and casts them to the declared types,
so schema drift in a file (an all-NULL column stored as INT, say) cannot leak
into the jobs. Identity casts are removed by the optimizer, so filters and
column pruning still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolake.schemas import (
    PAGE_SCHEMA, REQUEST_ATTEMPT_SCHEMA, SCAN_RUN_SCHEMA, SNAPSHOT_SCHEMA, TRACKED_ORG_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir``; with a schema, select and type its columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_repo_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored raw records of past runs: 14 raw fields plus run_id, org_login, fetched_at."""
    return read_table(spark, data_dir, "repo_snapshots", SNAPSHOT_SCHEMA)


def read_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed listing responses, one row per page requested."""
    return read_table(spark, data_dir, "api_pages", PAGE_SCHEMA)


def read_scan_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scan run with its date, times, status and listing settings."""
    return read_table(spark, data_dir, "scan_runs", SCAN_RUN_SCHEMA)


def read_request_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scanner's log: one row per HTTP try of a listing page."""
    return read_table(spark, data_dir, "request_attempts", REQUEST_ATTEMPT_SCHEMA)


def read_tracked_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog of organizations to scan, as typed by operators."""
    return read_table(spark, data_dir, "tracked_orgs", TRACKED_ORG_SCHEMA)
