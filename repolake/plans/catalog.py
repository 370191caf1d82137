"""The organization catalog: the scan list and its coverage by the stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolake.functions.columns import request_name
from repolake.functions.json_fields import json_array_length
from repolake.operators.numbering import number_rows
from repolake.schemas import DEFAULT_PER_PAGE
from repolake.sources.tables import read_api_pages, read_repo_snapshots, read_scan_runs, read_tracked_orgs


def scan_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations to request, as the listing accepts them (trimmed, lower case).

    One row per catalog entry, numbered by ``org_id``; entries with the same name
    are kept, so the scan requests them again.
    """
    orgs = read_tracked_orgs(spark, data_dir).select("org_id", request_name("login").alias("request_name"))
    return number_rows(orgs, ["org_id"], "position").select("org_id", "request_name", "position")


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names only in the catalog (``no_data``) or only in the stored data (``not_tracked``)."""
    tracked = (read_tracked_orgs(spark, data_dir).select(request_name("login").alias("name"))
               .distinct().withColumn("_t", F.lit(True)))
    seen = (read_repo_snapshots(spark, data_dir).select(request_name("org_login").alias("name"))
            .distinct().withColumn("_d", F.lit(True)))
    both = tracked.join(seen, "name", "full_outer")
    status = F.when(F.col("_d").isNull(), "no_data").when(F.col("_t").isNull(), "not_tracked")
    return both.select("name", status.alias("status")).where(F.col("status").isNotNull())


def rescan_list(spark: SparkSession, data_dir: str, run_id: int = 2024040101) -> DataFrame:
    """Catalog organizations whose scan in a run is missing or incomplete: the page to resume
    from, and whether it never landed (``missing``), ``failed`` or cannot be read (``bad_json``).

    A scan is complete when its pages, from 1 without a gap, are full up to a short or empty
    one. Of a page that landed more than once the latest counts.
    """
    run = read_scan_runs(spark, data_dir).where(F.col("run_id") == F.lit(run_id)).select("per_page").first()
    n = json_array_length("body")
    state = (F.when(F.col("status") == "failed", "failed").when(n.isNull(), "bad_json")
              .when(n < (run[0] if run else DEFAULT_PER_PAGE), "short").otherwise("full"))
    pages = (read_api_pages(spark, data_dir).where((F.col("run_id") == F.lit(run_id)) & (F.col("page") >= 1))
             .select("org_login", "page", "page_id", state.alias("state"))
             .groupBy("org_login", "page").agg(F.max_by("state", "page_id").alias("state")))
    following = F.lead("page").over(Window.partitionBy("org_login").orderBy("page"))

    def stop(page, reason):
        return F.struct(page.cast("int").alias("resume_page"), reason.alias("reason"))

    missing = F.lit("missing")
    stops = (F.when(F.col("state") != "full", stop(F.col("page"), F.col("state")))
              .when(~F.col("following").eqNullSafe(F.col("page") + 1), stop(F.col("page") + 1, missing)))
    ends = (pages.withColumn("following", following).groupBy(F.col("org_login").alias("request_name"))
                 .agg(F.min("page").alias("first"), F.min(stops).alias("stop")))
    names = read_tracked_orgs(spark, data_dir).select(request_name("login").alias("request_name")).distinct()
    return (names.join(ends, "request_name", "left")
                 .withColumn("stop", F.when(F.col("first") == 1, F.col("stop")).otherwise(stop(F.lit(1), missing)))
                 .select("request_name", "stop.*").where(F.col("reason") != "short"))


# DuckDB reference SQL of the catalog queries.
SCAN_LIST_SQL = r"""
SELECT org_id, lower(regexp_replace(login, '^\s+|\s+$', '', 'g')) AS request_name,
       CAST(row_number() OVER (ORDER BY org_id) AS INTEGER) AS position
FROM tracked_orgs"""

CATALOG_COVERAGE_SQL = r"""
WITH t AS (SELECT DISTINCT lower(regexp_replace(login, '^\s+|\s+$', '', 'g')) AS name FROM tracked_orgs),
d AS (SELECT DISTINCT lower(regexp_replace(org_login, '^\s+|\s+$', '', 'g')) AS name FROM repo_snapshots)
SELECT name, 'no_data' AS status FROM t WHERE name NOT IN (SELECT name FROM d)
UNION ALL
SELECT name, 'not_tracked' AS status FROM d WHERE name NOT IN (SELECT name FROM t)"""

RESCAN_LIST_SQL = r"""
WITH RECURSIVE names AS (
    SELECT DISTINCT lower(regexp_replace(login, '^\s+|\s+$', '', 'g')) AS request_name FROM tracked_orgs
),
landed AS (
    SELECT * FROM api_pages WHERE run_id = 2024040101
    QUALIFY row_number() OVER (PARTITION BY org_login, page ORDER BY page_id DESC) = 1
),
sized AS (
    SELECT org_login, page, status,
           CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
                THEN json_array_length(body) END AS n
    FROM landed
),
walk AS (
    SELECT request_name, 1 AS page FROM names
    UNION ALL
    SELECT w.request_name, w.page + 1 FROM walk w JOIN sized s ON s.org_login = w.request_name AND s.page = w.page
    WHERE s.status <> 'failed' AND s.n >= 100
),
ends AS (SELECT request_name, max(page) AS page FROM walk GROUP BY request_name)
SELECT request_name, CAST(e.page AS INTEGER) AS resume_page,
       CASE WHEN s.page IS NULL THEN 'missing' WHEN status = 'failed' THEN 'failed' ELSE 'bad_json' END AS reason
FROM ends e LEFT JOIN sized s ON s.org_login = e.request_name AND s.page = e.page
WHERE s.page IS NULL OR status = 'failed' OR n IS NULL"""
