"""Ingest: landed listing pages to the raw snapshot, page checks and resumption."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolake.lake import Lake
from repolake.operators.lookup import bounded_lookup, keep_values, materialize
from repolake.operators.pages import (
    SCAN_KEYS, VERDICT_COLUMNS, label_pages, newest_scan_per_org, raw_snapshot, scan_records,
    scan_summary,
)
from repolake.operators.zones import read_raw_snapshot
from repolake.plans.sql_parts import SCAN_RECORDS_CTE_SQL
from repolake.schemas import RAW_SCHEMA
from repolake.sources.tables import read_api_pages, read_scan_runs

log = logging.getLogger(__name__)


def newest_landed_run(pages: DataFrame):
    """The greatest run_id among landed pages."""
    return pages.agg(F.max("run_id")).first()[0]


def ingest_run(spark: SparkSession, pages: DataFrame, scan_runs: DataFrame, run_id,
               raw_path: str) -> tuple[DataFrame, bool]:
    """Ingest the landed pages of one run into the raw snapshot at ``raw_path``.

    A per-scan summary (end page and records kept, from array lengths only) is taken
    first: it reports records per organization, decides whether there is anything
    to write, and is broadcast to select the kept pages, so the bodies are parsed
    once, by the write. Returns the snapshot as stored and whether this run wrote
    it; with no records nothing is written and the previous snapshot stays.
    """
    run_pages = pages.where(F.col("run_id") == F.lit(run_id))
    limits = scan_runs.where(F.col("run_id") == F.lit(run_id))
    summary = bounded_lookup(scan_summary(run_pages, limits))
    for row in summary.toLocalIterator():
        log.info("run %s: %s records from %s", run_id, row["records"], row["org_login"])
    total = summary.agg(F.sum("records")).first()[0] or 0
    if total == 0:
        log.warning("run %s landed no records; the raw snapshot is left as it was", run_id)
        return spark.createDataFrame([], RAW_SCHEMA), False
    raw_snapshot(scan_records(run_pages, ends=summary)).write.mode("overwrite").parquet(raw_path)
    return read_raw_snapshot(spark, raw_path), True


def ingest_pages(spark: SparkSession, data_dir: str, run_id=None, lake: Lake | None = None) -> DataFrame:
    """Raw snapshot (14 fields) of one landed run; defaults to the newest landed run.

    Per organization, pages are taken in order up to the page that ended the scan
    (failed, not a JSON array, empty or short). The snapshot replaces the previous
    one; an empty ingest keeps it.
    """
    lake = lake or Lake.fresh(spark, "ingest")
    pages = read_api_pages(spark, data_dir)
    if run_id is None:
        run_id = newest_landed_run(pages)
    snapshot, _ = ingest_run(spark, pages, read_scan_runs(spark, data_dir), run_id, lake.raw)
    return snapshot


def ingest_resume(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Raw records of one scan date after a crash, each organization from its newest run.

    Among the runs of ``run_date`` (default: the newest date with landed pages), each
    organization is ingested once, from the greatest run that landed a page for it.
    Output carries the run and organization of each record's page.
    """
    pages = read_api_pages(spark, data_dir)
    runs = read_scan_runs(spark, data_dir)
    if run_date is None:
        run_date = (pages.select("run_id").distinct()
                         .join(runs.select("run_id", "run_date"), "run_id")
                         .agg(F.max("run_date")).first()[0])
    date_runs = runs.where(F.col("run_date") == F.lit(str(run_date)).cast("date"))
    day_pages = keep_values(pages, "run_id", date_runs.select("run_id"))
    return scan_records(newest_scan_per_org(day_pages), date_runs)


def validate_pages(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Verdict per landed page; pages that cannot be used are copied to quarantine."""
    lake = lake or Lake.fresh(spark, "pages")
    body = F.when(F.col("verdict") != "ok", F.col("body"))
    # Kept once, so that no body is parsed again; only bodies for quarantine are kept with it.
    labelled = materialize(label_pages(read_api_pages(spark, data_dir)).withColumn("body", body))
    labelled.where(F.col("verdict") != "ok").write.mode("overwrite").parquet(lake.path("quarantine", "pages"))
    return labelled.select(*VERDICT_COLUMNS)


def org_fetch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and organization: pages, records, failed pages and how the scan ended."""
    pages = read_api_pages(spark, data_dir)
    last = F.max_by(F.struct("status", "n_records"), "page")
    agg = pages.groupBy(*SCAN_KEYS).agg(
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum(F.when(F.col("status") == "ok", F.col("n_records"))), F.lit(0))
         .cast("bigint").alias("records"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed_pages"),
        last.alias("_last"),
    )
    ended = (F.when(F.col("_last.status") == "failed", "failed")
              .when(F.col("_last.n_records") == 0, "empty")
              .when(F.col("_last.n_records") < 100, "short")
              .otherwise("open"))
    return agg.select(*SCAN_KEYS, "pages", "records", "failed_pages", ended.alias("ended"))


# DuckDB reference SQL of the ingest jobs (see repolake.plans.sql_parts).
INGEST_PAGES_SQL = f"""
WITH {SCAN_RECORDS_CTE_SQL}
SELECT * EXCLUDE (run_id, org_login) FROM scan_records
WHERE run_id = (SELECT max(run_id) FROM api_pages)"""

INGEST_RESUME_SQL = f"""
WITH day_pages AS (
    SELECT p.* FROM api_pages p JOIN scan_runs r USING (run_id)
    WHERE r.run_date = (SELECT max(r2.run_date) FROM api_pages p2 JOIN scan_runs r2 USING (run_id))
),
newest AS (SELECT org_login, max(run_id) AS run_id FROM day_pages GROUP BY org_login),
api_pages AS (SELECT d.* FROM day_pages d JOIN newest USING (org_login, run_id)),
{SCAN_RECORDS_CTE_SQL}
SELECT * FROM scan_records"""

VALIDATE_PAGES_SQL = """
WITH parsed AS (
    SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
                   THEN CAST(json_array_length(body) AS INTEGER) END AS n_parsed
    FROM api_pages
)
SELECT page_id, run_id, org_login, page,
       CASE WHEN status = 'failed' THEN 'failed'
            WHEN n_parsed IS NULL THEN 'bad_json'
            WHEN n_parsed <> n_records THEN 'count_mismatch'
            ELSE 'ok' END AS verdict,
       n_parsed
FROM parsed"""

ORG_FETCH_COUNTS_SQL = """
SELECT run_id, org_login, count(*) AS pages,
       coalesce(sum(n_records) FILTER (WHERE status = 'ok'), 0) AS records,
       count(*) FILTER (WHERE status = 'failed') AS failed_pages,
       CASE WHEN arg_max(status, page) = 'failed' THEN 'failed'
            WHEN arg_max(n_records, page) = 0 THEN 'empty'
            WHEN arg_max(n_records, page) < 100 THEN 'short'
            ELSE 'open' END AS ended
FROM api_pages GROUP BY run_id, org_login"""
