"""A current table that mirrors the listing, removals included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolake.functions.json_fields import json_records, typed_raw_fields
from repolake.lake import Lake
from repolake.operators.commits import Part, commit, committed
from repolake.operators.curate import STANDARD_FIELDS, typed_columns
from repolake.operators.lookup import bounded_lookup
from repolake.operators.pages import ending_pages, first_ends, label_pages, up_to_end
from repolake.operators.snapshots import observe_by_id
from repolake.plans.ingest import newest_landed_run
from repolake.plans.sql_parts import OBSERVATIONS_CTE_SQL, RAW_FROM_JSON_SQL, TYPED_COLUMNS_SQL
from repolake.schemas import DEFAULT_PER_PAGE
from repolake.sources.tables import read_api_pages, read_repo_snapshots, read_scan_runs

MIRROR_FIELDS = [*STANDARD_FIELDS, "last_run_id"]


def complete_scans(pages: DataFrame, limits: DataFrame) -> DataFrame:
    """``org_login`` of the organizations whose pages of one run, from the first without a gap, are
    valid up to one that is not full."""
    judged = bounded_lookup(label_pages(pages).select("run_id", "org_login", "page", "verdict", "n_parsed"))
    full = F.coalesce(F.col("per_page"), F.lit(DEFAULT_PER_PAGE))
    judged = judged.join(bounded_lookup(limits.select("run_id", "per_page")), "run_id", "left")
    valid = F.col("verdict") == "ok"
    ends = judged.groupBy("org_login").agg(F.min(F.when(valid & (F.col("n_parsed") < full), F.col("page"))).alias("last"))
    return (judged.join(bounded_lookup(ends), "org_login").where(F.col("page").between(1, F.col("last")))
                  .groupBy("org_login", "last").agg(F.countDistinct("page").alias("n"), F.min(valid).alias("all_valid"))
                  .where("all_valid AND n = last").select("org_login"))


def listed_repositories(pages: DataFrame, limits: DataFrame) -> DataFrame:
    """One typed row per id among the records that ingesting one run keeps: the record on the page
    fetched last, then with the greatest page_id, then the last on its page."""
    kept = up_to_end(pages, bounded_lookup(first_ends(ending_pages(pages, limits)))).where("status = 'ok'")
    records = kept.select("run_id", "org_login", "fetched_at", "page_id", F.posexplode(json_records("body")).alias("at", "record"))
    typed = (records.select(*typed_raw_fields(F.col("record")), "run_id", "org_login", "fetched_at", "page_id", "at")
                    .select(*typed_columns(), F.col("run_id").alias("last_run_id"), "org_login", "fetched_at", "page_id", "at"))
    return (typed.where("id IS NOT NULL").groupBy("id")
                 .agg(F.max_by(F.struct(*MIRROR_FIELDS[1:], "org_login"), F.struct("fetched_at", "page_id", "at")).alias("row"))
                 .select("id", "row.*"))


def apply_run(current: DataFrame, pages: DataFrame, limits: DataFrame, run_id: int) -> DataFrame:
    """``current`` after one landed run: its records inserted or in place of older rows, and rows
    without a record removed where their organization was scanned completely.

    Rows that a later run has brought up to date stay as they are.
    """
    pages = pages.where(F.col("run_id") == F.lit(run_id))
    listed = listed_repositories(pages, limits).select("id", F.struct(*MIRROR_FIELDS[1:], "org_login").alias("new"))
    old = current.select("id", F.struct(*MIRROR_FIELDS[1:], "org_login").alias("old"))
    complete = bounded_lookup(complete_scans(pages, limits).select(F.col("org_login").alias("scanned")))
    newer = F.col("old.last_run_id") > F.lit(run_id)
    both = old.join(listed, "id", "full_outer").join(complete, F.col("old.org_login") == F.col("scanned"), "left")
    kept = F.when(F.coalesce(newer, F.lit(False)), F.col("old")).otherwise(
        F.coalesce("new", F.when(F.col("scanned").isNull(), F.col("old"))))
    return both.select("id", kept.alias("row")).where("row IS NOT NULL").select("id", "row.*")


def sync_current_table(spark: SparkSession, data_dir: str, run_id: int | None = None,
                       lake: Lake | None = None) -> DataFrame:
    """Bring the lake's mirror of the listing up to a landed run (default: the newest); returns it,
    one row per repository with the run its values come from.

    Where the scan of an organization broke off or lacks a page, its repositories that the run
    does not list stay: only a complete scan tells that one is gone. Each call writes a new table
    and switches to it at once; applying the run that was applied last changes nothing. The first
    call starts from the last stored record of every repository.
    """
    lake = lake or Lake.fresh(spark, "mirror")
    root, pages = lake.path("tables", "listing"), read_api_pages(spark, data_dir)
    if run_id is None:
        run_id = newest_landed_run(pages)

    def switch_to(rows: DataFrame, run: int | None) -> None:
        name = str(int(committed(spark, root)[0].name) + 1 if committed(spark, root) else 1)
        rows.write.mode("overwrite").parquet(f"{root}/version={name}")  # over what a killed call left
        commit(spark, root, [Part(name, run)])

    def current() -> DataFrame:
        return spark.read.parquet(f"{root}/version={committed(spark, root)[0].name}")

    if not committed(spark, root):
        last = F.max_by(F.struct(*STANDARD_FIELDS[1:], F.col("run_id").alias("last_run_id"), "org_login"), "run_id")
        stored = observe_by_id(read_repo_snapshots(spark, data_dir)).where("id IS NOT NULL")
        switch_to(stored.groupBy("id").agg(last.alias("row")).select("id", "row.*"), None)
    if committed(spark, root)[0].run_id != run_id:
        switch_to(apply_run(current(), pages, read_scan_runs(spark, data_dir), run_id), run_id)
    return current().select(*MIRROR_FIELDS)


# DuckDB reference SQL: the newest landed run applied to the last stored records.
SYNC_CURRENT_TABLE_SQL = f"""
WITH {OBSERVATIONS_CTE_SQL},
start AS (SELECT * FROM obs QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC) = 1),
checked AS (
    SELECT p.*, coalesce(r.per_page, 100) AS per_page,
           CASE WHEN p.status = 'ok' AND json_valid(p.body) AND json_type(p.body) = 'ARRAY' THEN json_array_length(p.body) END AS n
    FROM api_pages p LEFT JOIN scan_runs r USING (run_id) WHERE run_id = (SELECT max(run_id) FROM api_pages)
),
ends AS (SELECT org_login, min(page) AS end_page FROM checked WHERE n IS NULL OR n < per_page GROUP BY org_login),
whole AS (
    SELECT c.org_login FROM checked c JOIN ends e USING (org_login) WHERE c.page <= e.end_page
    GROUP BY c.org_login, e.end_page HAVING bool_and(n IS NOT NULL AND n = n_records) AND count(DISTINCT page) = e.end_page
),
elements AS (
    SELECT run_id, fetched_at, page_id, generate_subscripts(CAST(json_extract(body, '$[*]') AS JSON[]), 1) AS place,
           unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS rec
    FROM checked c LEFT JOIN ends e USING (org_login) WHERE n > 0 AND (end_page IS NULL OR page <= end_page)
),
raw AS (SELECT {RAW_FROM_JSON_SQL}, run_id, fetched_at, page_id, place FROM elements),
listed AS (
    SELECT {TYPED_COLUMNS_SQL}, run_id AS last_run_id FROM raw WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1
)
SELECT * FROM listed
UNION ALL
SELECT * EXCLUDE (run_id, org_login, fetched_at), run_id AS last_run_id FROM start
WHERE id NOT IN (SELECT id FROM listed) AND org_login NOT IN (SELECT org_login FROM whole)"""
