"""Publish: the curated history to the analytics dataset and the relational table, and the full run."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from repolake.lake import Lake, path_exists
from repolake.operators.commits import Part
from repolake.operators.curate import curate
from repolake.operators.zones import (
    IMPORTED_RUN, analytics_parts, analytics_versions, append_analytics, append_history, history_parts, publish_view,
    read_analytics, read_history,
)
from repolake.plans.history import ensure_history, run_date_of
from repolake.plans.ingest import ingest_run, newest_landed_run
from repolake.plans.sql_parts import (
    BACKFILL_CTE_SQL, CURATED_COLUMNS_SQL, SCAN_RECORDS_CTE_SQL, TYPED_COLUMNS_SQL,
)
from repolake.sources.tables import read_api_pages, read_repo_snapshots, read_scan_runs

log = logging.getLogger(__name__)

REPOS_TABLE = "repos"


def publish(spark: SparkSession, lake: Lake, table: str = REPOS_TABLE) -> DataFrame:
    """Append the whole history to the analytics dataset, then replace ``table`` with the dataset.

    The history's row count is taken while the append runs (an observed metric, not
    a second pass) and logged. The table is recreated over the dataset up to this
    publish without copying it; any failure raises before that, so a failed publish
    leaves the old table as it was.
    """
    version = _newest(history_parts(spark, lake.history))
    history = read_history(spark, lake.history)
    seen = Observation("history")
    number = append_analytics(history.observe(seen, F.count(F.lit(1)).alias("rows")), lake.analytics, version)
    log.info("publish %s: %s history rows", number, seen.get["rows"])
    return publish_view(spark, lake.analytics, table, number)


def _newest(parts: list[Part]) -> int:
    return max((p.version for p in parts), default=0)


def finish_publish(spark: SparkSession, lake: Lake, table: str = REPOS_TABLE) -> None:
    """Do what a publish that was killed, or never began, left undone: publish the history if it has
    a batch that was not published, else point ``table`` at the newest publish."""
    published = analytics_parts(spark, lake.analytics)
    if not published or _newest(history_parts(spark, lake.history)) > _newest(published):
        publish(spark, lake, table)
    else:
        publish_view(spark, lake.analytics, table, int(published[-1].name))


def publish_history(spark: SparkSession, data_dir: str, lake: Lake | None = None,
                    table: str = REPOS_TABLE) -> DataFrame:
    """Publish the stored history once (an empty lake's is first built from all stored runs);
    returns table ``repos``."""
    lake = lake or Lake.fresh(spark, "publish")
    ensure_history(spark, data_dir, lake)
    return publish(spark, lake, table)


def full_run(spark: SparkSession, data_dir: str, run_id=None, lake: Lake | None = None,
             table: str = REPOS_TABLE) -> DataFrame:
    """Ingest, curate and publish the newest landed run on top of the stored history.

    An empty lake's history starts as every stored run curated as its own batch. The landed run
    (default: the newest) is ingested into the raw snapshot, curated as one batch
    dated by its run and appended, and the history is published. When the ingest
    finds no records, curation and publishing are skipped. Returns the history.
    """
    lake = lake or Lake.fresh(spark, "full-run")
    ensure_history(spark, data_dir, lake)
    run_landed(spark, data_dir, lake, run_id, table)
    return read_history(spark, lake.history)


def run_landed(spark: SparkSession, data_dir: str, lake: Lake, run_id=None, table: str = REPOS_TABLE) -> bool:
    """Ingest one landed run (default: the newest) into ``lake``, curate it onto the history and
    publish. Without records nothing is done after the ingest; returns whether there were any."""
    added = add_landed(spark, data_dir, lake, run_id)
    if added:
        publish(spark, lake, table)
    return added


def add_landed(spark: SparkSession, data_dir: str, lake: Lake, run_id=None) -> bool:
    """The part of :func:`run_landed` before the publish."""
    pages = read_api_pages(spark, data_dir)
    scan_runs = read_scan_runs(spark, data_dir)
    if run_id is None:
        run_id = newest_landed_run(pages)
    raw, wrote = ingest_run(spark, pages, scan_runs, run_id, lake.raw)
    if not wrote:
        log.warning("run %s: nothing ingested; curate and publish skipped", run_id)
        return False
    append_history(curate(raw, run_date_of(scan_runs, run_id)), lake.history, run_id=run_id)
    return True


def pending_runs(spark: SparkSession, data_dir: str, lake: Lake) -> list[int]:
    """Finished landed runs that the lake's history lacks, oldest first."""
    parts = history_parts(spark, lake.history)
    finished = read_scan_runs(spark, data_dir).where(F.col("status") == "succeeded").select("run_id")
    landed = read_api_pages(spark, data_dir).select("run_id").distinct().join(finished, "run_id", "left_semi")
    # A history without a log, or moved here from an earlier lake, was made from the stored runs.
    if any(not p.name or p.run_id == IMPORTED_RUN for p in parts):
        landed = landed.join(read_repo_snapshots(spark, data_dir).select("run_id").distinct(), "run_id", "left_anti")
        if path_exists(spark, added := lake.path("curated", "added_runs")):
            landed = landed.join(spark.read.parquet(added), "run_id", "left_anti")
    return sorted({r.run_id for r in landed.collect()} - {p.run_id for p in parts})


def catch_up_runs(spark: SparkSession, data_dir: str, lake: Lake | None = None,
                  table: str = REPOS_TABLE) -> DataFrame:
    """The daily run: every finished landed run that the history lacks is ingested, curated as its
    own batch, appended and published, oldest first; returns the rows added.

    Stored rows stay as they are and runs that crashed are left out. The job may be killed at any
    moment: a batch and the note which run it holds appear in one step, as does a publish, so the
    next call finishes what was left open and adds and publishes each run once. A call with
    nothing pending changes nothing. An empty lake starts from all stored runs, published once.
    """
    lake = lake or Lake.fresh(spark, "catch-up")
    ensure_history(spark, data_dir, lake)
    finish_publish(spark, lake, table)
    added = [run for run in pending_runs(spark, data_dir, lake) if run_landed(spark, data_dir, lake, run, table)]
    return read_history(spark, lake.history, runs=added)


def published_rows(spark: SparkSession, lake: Lake, table: str = REPOS_TABLE) -> DataFrame:
    """``(processed_at, history_rows, dataset_rows, table_rows)``: how many rows of each date the
    history, the analytics dataset and ``table`` hold, to compare them after a run."""
    held = {"history_rows": read_history(spark, lake.history), "dataset_rows": read_analytics(spark, lake.analytics),
            "table_rows": spark.table(table)}
    counted = [rows.groupBy("processed_at").agg(*[F.count(F.lit(1 if c == name else None)).alias(c) for c in held])
               for name, rows in held.items()]
    return reduce(DataFrame.unionByName, counted).groupBy("processed_at").agg(*[F.sum(c).alias(c) for c in held])


def publish_versions(spark: SparkSession, data_dir: str, lake: Lake | None = None,
                     table: str = REPOS_TABLE) -> DataFrame:
    """Every publish of table ``repos``: committed or not, the rows and dates it added,
    and the rows the table holds at that version, so a failed or bad publish can be
    rolled back (:func:`rollback_publish`) to the version before it.

    With a ``lake`` its publishes are reported. Without one, the stored runs are
    backfilled and published, then the newest landed run is ingested, curated and
    published again, and those publishes are reported.
    """
    if lake is None:
        lake = Lake.fresh(spark, "versions")
        ensure_history(spark, data_dir, lake)
        publish(spark, lake, table)
        run_landed(spark, data_dir, lake, None, table)
    return analytics_versions(spark, lake.analytics)


def rollback_publish(spark: SparkSession, lake: Lake, to: int, table: str = REPOS_TABLE) -> DataFrame:
    """Point ``table`` back at the analytics dataset up to publish ``to`` (which must have
    committed); later publish folders stay on disk and can be restored the same way."""
    return publish_view(spark, lake.analytics, table, to)


# DuckDB reference SQL of the publish jobs (see repolake.plans.sql_parts).
PUBLISH_HISTORY_SQL = f"""
WITH {BACKFILL_CTE_SQL}
SELECT {CURATED_COLUMNS_SQL} FROM backfill"""

FULL_RUN_SQL = f"""
WITH {BACKFILL_CTE_SQL}, {SCAN_RECORDS_CTE_SQL},
new_batch AS (
    SELECT {TYPED_COLUMNS_SQL} FROM scan_records
    WHERE run_id = (SELECT max(run_id) FROM api_pages)
)
SELECT {CURATED_COLUMNS_SQL} FROM backfill
UNION ALL
SELECT n.*,
       CAST(CASE WHEN language IS NULL THEN 0
                 ELSE count(language) OVER (PARTITION BY language) END AS BIGINT),
       (SELECT run_date FROM scan_runs WHERE run_id = (SELECT max(run_id) FROM api_pages))
FROM new_batch n"""

CATCH_UP_RUNS_SQL = f"""
WITH {SCAN_RECORDS_CTE_SQL},
added AS (
    SELECT {TYPED_COLUMNS_SQL}, run_id FROM scan_records
    WHERE run_id IN (SELECT run_id FROM scan_runs WHERE status = 'succeeded')
      AND run_id NOT IN (SELECT run_id FROM repo_snapshots)
)
SELECT a.* EXCLUDE (run_id),
       CAST(CASE WHEN language IS NULL THEN 0
                 ELSE count(language) OVER (PARTITION BY a.run_id, language) END AS BIGINT) AS language_count,
       r.run_date AS processed_at
FROM added a JOIN scan_runs r ON r.run_id = a.run_id"""

# Publish 1 holds the backfilled history; publish 2, made only when the newest landed run
# had records, holds the history after the full run. Both commit.
PUBLISH_VERSIONS_SQL = f"""
WITH first_publish AS ({PUBLISH_HISTORY_SQL}),
second_publish AS ({FULL_RUN_SQL}),
v AS (
    SELECT 1 AS publish, count(*) AS rows, count(DISTINCT processed_at) AS dates,
           min(processed_at) AS first_date, max(processed_at) AS last_date
    FROM first_publish
    UNION ALL
    SELECT 2, count(*), count(DISTINCT processed_at), min(processed_at), max(processed_at)
    FROM second_publish
    HAVING count(*) > (SELECT count(*) FROM first_publish)
)
SELECT CAST(publish AS INTEGER) AS publish, true AS committed, rows, dates, first_date, last_date,
       CAST(sum(rows) OVER (ORDER BY publish) AS BIGINT) AS table_rows
FROM v"""
