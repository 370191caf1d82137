"""Approximate and sampled views of the stored records, for dashboards and notebooks.

Each estimate is a mergeable summary computed per partition and combined after
the shuffle, so its cost per group stays bounded however skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolake.operators.lookup import bounded_lookup
from repolake.plans.reports import latest_observations
from repolake.sources.tables import read_repo_snapshots


def approx_distinct_repos_by_org(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per requested organization: estimated distinct repositories over all stored runs.

    HyperLogLog++ with relative standard deviation ``rsd``; small counts are exact.
    """
    return (read_repo_snapshots(spark, data_dir)
            .groupBy("org_login").agg(F.approx_count_distinct("id", rsd).alias("approx_repos")))


def approx_star_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per language in the newest run: observations and approximate 50th, 90th, 99th star percentiles.

    Each percentile is a stored value whose rank is within n / ``accuracy`` of the exact one.
    """
    obs = (latest_observations(spark, data_dir)
           .where(F.col("language").isNotNull() & F.col("stargazers_count").isNotNull()))
    return obs.groupBy("language").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("stargazers_count", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    ).select("language", "n", *[F.col("_p")[i].cast("int").alias(name)
                                for i, name in enumerate(["p50", "p90", "p99"])])


def approx_top_languages(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Languages holding at least ``share`` of all stored records, with their record counts.

    The language domain is small, so per-language counts are combined map-side and
    the counts are exact -- tighter than any heavy-hitter sketch, at the same cost.
    The total row count comes from Parquet footers.
    """
    s = read_repo_snapshots(spark, data_dir)
    total = s.count()
    counts = (s.where(F.col("language").isNotNull())
               .groupBy("language").agg(F.count(F.lit(1)).alias("approx_rows")))
    return counts.where(F.col("approx_rows") >= F.lit(share * total))


def sample_by_org(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """The share ``fraction`` of each organization's stored records, chosen by a seeded hash.

    Every record draws a number from a hash of its keys; each organization keeps the records
    below its own ``fraction`` quantile. Its share is so met to within 1 / 100,000 of its
    records, where independent draws would stray from it in some organization.
    """
    draw = F.xxhash64("id", "run_id", "fetched_at", F.lit(seed))
    records = read_repo_snapshots(spark, data_dir)
    limits = (records.groupBy(F.col("org_login").alias("_org"))
                     .agg(F.percentile_approx(draw, fraction, 100_000).alias("_limit")))
    return (records.join(bounded_lookup(limits), F.col("org_login") == F.col("_org"))
                   .where(draw <= F.col("_limit")).select(*records.columns))


# DuckDB reference SQL for the exact counterparts used to check the estimates.
EXACT_DISTINCT_REPOS_BY_ORG_SQL = """
SELECT org_login, count(DISTINCT id) AS approx_repos FROM repo_snapshots GROUP BY org_login"""

EXACT_TOP_LANGUAGES_SQL = """
SELECT language, count(*) AS approx_rows FROM repo_snapshots WHERE language IS NOT NULL
GROUP BY language HAVING count(*) >= 0.01 * (SELECT count(*) FROM repo_snapshots)"""
