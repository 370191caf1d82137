"""Dashboards over observations: the newest run, and per-run figures by organization and language.

An observation is one stored record per (run_id, id) -- the latest fetched --
typed as curation types it. Queries about "the newest stored run" resolve that
run first and filter by it as a literal, so the filter reaches the Parquet scan
before records are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolake.functions.columns import utc_date
from repolake.operators.lookup import bounded_lookup, keep_values
from repolake.operators.snapshots import latest_run_id, observe, only_run
from repolake.plans.history import latest_run_per_date
from repolake.plans.sql_parts import OBSERVATIONS_CTE_SQL
from repolake.sources.tables import read_repo_snapshots, read_scan_runs


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of the newest stored run only."""
    snapshots = read_repo_snapshots(spark, data_dir)
    return observe(only_run(snapshots, latest_run_id(snapshots)))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of every stored run."""
    return observe(read_repo_snapshots(spark, data_dir))


def org_summary_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organization in the newest run: repositories, stars, forks, archived, private, top language.

    Counted per (organization, language) first, then rolled up per organization;
    the top language is the one with most observations, ties to the smallest name.
    """
    obs = latest_observations(spark, data_dir)
    per_lang = obs.groupBy("organization", "language").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("stargazers_count").alias("stars"),
        F.sum("forks_count").alias("forks"),
        F.count(F.when(F.col("archived"), 1)).alias("archived"),
        F.count(F.when(F.col("visibility") == "private", 1)).alias("private"),
    )
    rank_key = F.when(F.col("language").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), "language"))
    return per_lang.groupBy("organization").agg(
        F.sum("n").cast("bigint").alias("repos"),
        F.sum("stars").cast("bigint").alias("stars"),
        F.sum("forks").cast("bigint").alias("forks"),
        F.sum("archived").cast("bigint").alias("archived"),
        F.sum("private").cast("bigint").alias("private"),
        F.min_by("language", rank_key).alias("top_language"),
    )


def language_share_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and organization, each language's observations and share of the organization's."""
    counts = (observations(spark, data_dir)
              .groupBy("run_id", "organization", "language")
              .agg(F.count(F.lit(1)).alias("repos")))
    total = F.sum("repos").over(Window.partitionBy("run_id", "organization"))
    return counts.withColumn("share", F.col("repos") / total)


def language_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date (its latest stored run only) and language: observations."""
    snapshots = read_repo_snapshots(spark, data_dir)
    winners = bounded_lookup(latest_run_per_date(snapshots, read_scan_runs(spark, data_dir)))
    obs = observe(keep_values(snapshots, "run_id", winners.select("run_id")))
    return (obs.where(F.col("language").isNotNull())
               .join(winners, "run_id")
               .groupBy("run_date", "language")
               .agg(F.count(F.lit(1)).alias("repos")))


def top_starred_per_org(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-starred repositories of each organization in the newest run.

    Ordered by stars descending (NULL last), then id. The rank filter lets Spark keep
    only the top ``k`` per organization in each task before the shuffle, so the hot
    organization never moves whole.
    """
    obs = latest_observations(spark, data_dir).where(F.col("organization").isNotNull())
    w = Window.partitionBy("organization").orderBy(F.col("stargazers_count").desc_nulls_last(),
                                                   F.col("id").asc())
    return (obs.withColumn("rank", F.row_number().over(w))
               .where(F.col("rank") <= k)
               .select("organization", F.col("rank").cast("int"), "id", "name", "stargazers_count"))


def star_totals_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and organization: observations, total stars and total forks."""
    return (observations(spark, data_dir)
            .groupBy("run_id", "organization")
            .agg(F.count(F.lit(1)).alias("repos"),
                 F.coalesce(F.sum("stargazers_count"), F.lit(0)).cast("bigint").alias("stars"),
                 F.coalesce(F.sum("forks_count"), F.lit(0)).cast("bigint").alias("forks")))


def stale_repos(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Active repositories of the newest run not updated for over ``days`` days before it started."""
    snapshots = read_repo_snapshots(spark, data_dir)
    run_id = latest_run_id(snapshots)
    as_of = (read_scan_runs(spark, data_dir).where(F.col("run_id") == F.lit(run_id))
             .select(F.unix_micros("started_at")).first()[0])
    obs = observe(only_run(snapshots, run_id))
    as_of_col = F.timestamp_micros(F.lit(as_of))
    micros = F.unix_micros(as_of_col) - F.unix_micros(F.col("updated_at"))
    return (obs.where(~F.coalesce(F.col("archived"), F.lit(False)))
               .where(F.col("updated_at") < as_of_col - F.expr(f"INTERVAL {int(days)} DAYS"))
               .select("id", "organization", "name", "updated_at",
                       F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("days_stale")))


def repo_age_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organization and creation year (UTC), the newest run's observations."""
    obs = latest_observations(spark, data_dir)
    year = F.year(utc_date(F.col("created_at")))
    return (obs.groupBy("organization", year.cast("int").alias("created_year"))
               .agg(F.count(F.lit(1)).alias("repos")))


def language_rank_per_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of each organization's languages by observations in the newest run."""
    obs = (latest_observations(spark, data_dir)
           .where(F.col("organization").isNotNull() & F.col("language").isNotNull()))
    counts = obs.groupBy("organization", "language").agg(F.count(F.lit(1)).alias("repos"))
    w = Window.partitionBy("organization").orderBy(F.col("repos").desc())
    return counts.withColumn("rank", F.dense_rank().over(w).cast("int"))


def stars_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language in the newest run: observations, total stars and exact median stars."""
    obs = latest_observations(spark, data_dir).where(F.col("language").isNotNull())
    return obs.groupBy("language").agg(
        F.count(F.lit(1)).alias("repos"),
        F.sum("stargazers_count").cast("bigint").alias("stars"),
        F.median("stargazers_count").cast("double").alias("median_stars"),
    )


# DuckDB reference SQL of the reports (see repolake.plans.sql_parts).
_LATEST_SQL = f"""WITH {OBSERVATIONS_CTE_SQL},
latest AS (SELECT * FROM obs WHERE run_id = (SELECT max(run_id) FROM repo_snapshots))"""

ORG_SUMMARY_LATEST_SQL = f"""{_LATEST_SQL},
lang AS (
    SELECT organization, language, count(*) AS n FROM latest
    WHERE language IS NOT NULL GROUP BY organization, language
),
top AS (
    SELECT organization, language AS top_language FROM lang
    QUALIFY row_number() OVER (PARTITION BY organization ORDER BY n DESC, language) = 1
)
SELECT l.organization, count(*) AS repos, sum(stargazers_count) AS stars,
       sum(forks_count) AS forks, count(*) FILTER (WHERE archived) AS archived,
       count(*) FILTER (WHERE visibility = 'private') AS private,
       any_value(t.top_language) AS top_language
FROM latest l LEFT JOIN top t ON l.organization IS NOT DISTINCT FROM t.organization
GROUP BY l.organization"""

LANGUAGE_SHARE_BY_ORG_SQL = f"""WITH {OBSERVATIONS_CTE_SQL},
c AS (SELECT run_id, organization, language, count(*) AS repos FROM obs
      GROUP BY run_id, organization, language)
SELECT run_id, organization, language, repos,
       repos / sum(repos) OVER (PARTITION BY run_id, organization) AS share
FROM c"""

LANGUAGE_TREND_SQL = f"""WITH {OBSERVATIONS_CTE_SQL},
winners AS (
    SELECT r.run_date, max(r.run_id) AS run_id FROM scan_runs r
    WHERE r.run_id IN (SELECT run_id FROM repo_snapshots) GROUP BY r.run_date
)
SELECT w.run_date, o.language, count(*) AS repos
FROM obs o JOIN winners w USING (run_id)
WHERE o.language IS NOT NULL GROUP BY w.run_date, o.language"""

TOP_STARRED_PER_ORG_SQL = f"""{_LATEST_SQL}
SELECT organization, CAST(rank AS INTEGER) AS rank, id, name, stargazers_count FROM (
    SELECT *, row_number() OVER (PARTITION BY organization
                                 ORDER BY stargazers_count DESC NULLS LAST, id) AS rank
    FROM latest WHERE organization IS NOT NULL
) WHERE rank <= 10"""

STAR_TOTALS_BY_ORG_SQL = f"""WITH {OBSERVATIONS_CTE_SQL}
SELECT run_id, organization, count(*) AS repos,
       coalesce(sum(stargazers_count), 0) AS stars, coalesce(sum(forks_count), 0) AS forks
FROM obs GROUP BY run_id, organization"""

STALE_REPOS_SQL = f"""{_LATEST_SQL},
as_of AS (SELECT timezone('UTC', started_at) AS t FROM scan_runs
          WHERE run_id = (SELECT max(run_id) FROM repo_snapshots))
SELECT id, organization, name, updated_at,
       CAST(floor((epoch_us((SELECT t FROM as_of)) - epoch_us(updated_at)) / 86400000000) AS INTEGER)
           AS days_stale
FROM latest
WHERE archived IS NOT TRUE AND updated_at IS NOT NULL
  AND updated_at < (SELECT t FROM as_of) - INTERVAL 365 DAY"""

REPO_AGE_BY_YEAR_SQL = f"""{_LATEST_SQL}
SELECT organization, CAST(year(created_at) AS INTEGER) AS created_year, count(*) AS repos
FROM latest GROUP BY organization, year(created_at)"""

LANGUAGE_RANK_PER_ORG_SQL = f"""{_LATEST_SQL},
c AS (SELECT organization, language, count(*) AS repos FROM latest
      WHERE organization IS NOT NULL AND language IS NOT NULL GROUP BY organization, language)
SELECT organization, language, repos,
       CAST(dense_rank() OVER (PARTITION BY organization ORDER BY repos DESC) AS INTEGER) AS rank
FROM c"""

STARS_BY_LANGUAGE_SQL = f"""{_LATEST_SQL}
SELECT language, count(*) AS repos, sum(stargazers_count) AS stars,
       CAST(median(stargazers_count) AS DOUBLE) AS median_stars
FROM latest WHERE language IS NOT NULL GROUP BY language"""
