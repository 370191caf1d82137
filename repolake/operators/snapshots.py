"""Stored snapshot records: the newest run, deduplication and typed observations.

A run may store a repository more than once -- a page shift repeats records on
the next page, and a page landed twice repeats it exactly. An *observation* is
the one record per (run_id, id) with the greatest ``fetched_at``, typed as
curation types it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolake.operators.curate import typed_columns
from repolake.schemas import SNAPSHOT_FIELDS


def latest_run_id(snapshots: DataFrame):
    """The greatest ``run_id`` stored (one small aggregate over a single column)."""
    return snapshots.agg(F.max("run_id")).first()[0]


def only_run(df: DataFrame, run_id) -> DataFrame:
    """Rows of one run; the literal filter is pushed into the Parquet scan."""
    return df.where(F.col("run_id") == F.lit(run_id))


def dedupe(snapshots: DataFrame) -> DataFrame:
    """One record per (run_id, id): the one with the greatest ``fetched_at``.

    Records equal in id, run_id and fetched_at are identical, so which one is kept
    does not matter. ``row_number() = 1`` lets Spark insert a partial per-group
    limit before the shuffle, so repeats are dropped map-side.
    """
    w = Window.partitionBy("run_id", "id").orderBy(F.col("fetched_at").desc())
    return (snapshots.withColumn("_rn", F.row_number().over(w))
                     .where(F.col("_rn") == 1)
                     .select(*SNAPSHOT_FIELDS))


def observe(snapshots: DataFrame) -> DataFrame:
    """Typed observations: deduplicated records with curated types, plus run, login and fetch time."""
    return dedupe(snapshots).select(*typed_columns(), "run_id", "org_login", "fetched_at")


def observe_by_id(snapshots: DataFrame) -> DataFrame:
    """Typed observations hash-partitioned by ``id``.

    Partitioning by ``id`` alone satisfies both the deduplication (by run_id and id)
    and any later window or aggregate by ``id``, so queries that follow one
    repository across runs shuffle the records once instead of twice. ``id`` holds
    at most one observation per run, so no partition is hot.
    """
    return observe(snapshots.repartition("id"))


def typed_records(snapshots: DataFrame) -> DataFrame:
    """Every stored record (repeats kept), typed as curation types it."""
    return snapshots.select(*typed_columns(), "run_id", "org_login", "fetched_at")
