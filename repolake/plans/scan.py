"""Scan the live listing for every organization of the catalog and land its pages."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolake.lake import Lake
from repolake.plans.catalog import scan_list
from repolake.sources.listing import register_listing


def scan_live_listing(spark: SparkSession, data_dir: str, lake: Lake | None = None,
                      base_url: str = "https://api.github.com", per_page: int = 100,
                      retries: int = 5, timeout: float = 10.0, transport=None, sleep=None,
                      token=None, orgs_per_job: int = 100_000) -> DataFrame:
    """Fetch every catalog organization's listing in parallel and land one row per page.

    Organizations come from :func:`repolake.plans.catalog.scan_list` in catalog
    order (repeats kept, as the scanner requests them); the data source plans one
    task per organization on the driver, so a job takes ``orgs_per_job`` at a time. Pages are
    written to the landing zone once and returned from there, so later steps never refetch them.
    """
    lake = lake or Lake.fresh(spark, "scan")
    register_listing(spark, transport, sleep, token)
    target = lake.path("landing", "api_pages")
    listed = (r["request_name"] for r in scan_list(spark, data_dir).orderBy("position").toLocalIterator())
    while orgs := list(islice(listed, orgs_per_job)):
        (spark.read.format("repo_listing")
              .option("orgs", ",".join(orgs)).option("base_url", base_url)
              .option("per_page", per_page).option("retries", retries)
              .option("timeout", timeout).load().write.mode("append").parquet(target))
    return spark.read.parquet(target).select("org_login", "page", "status", "http_status", "attempts",
                                             "n_records", "body", F.col("fetched_at"))
