"""Feature building for the lake's models, as DataFrame transforms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def star_changes(obs: DataFrame) -> DataFrame:
    """Run-to-run star changes of each repository: one row per consecutive pair of observations."""
    w = Window.partitionBy("id").orderBy("run_id")
    return (obs.select("id", "run_id", "organization", "name", "stargazers_count",
                       F.lag("run_id").over(w).alias("prev_run_id"),
                       F.lag("stargazers_count").over(w).alias("prev_stars"))
               .where(F.col("prev_run_id").isNotNull() & F.col("prev_stars").isNotNull()
                      & F.col("stargazers_count").isNotNull())
               .withColumn("delta", F.col("stargazers_count") - F.col("prev_stars")))


def language_mix(obs: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Per organization: repositories and the share of each listed language (``share_0``, ...), plus
    ``share_other`` (other languages) and ``share_none`` (no language)."""
    # Columns are named by number: names that differ in case only, such as two spellings of a
    # language, would be one column.
    values = [f"share_{i}" for i in range(len(languages))] + ["share_other", "share_none"]
    bucket = F.when(F.col("language").isNull(), F.lit("share_none"))
    for name, language in zip(values, languages):
        bucket = bucket.when(F.col("language") == language, F.lit(name))
    bucket = bucket.otherwise(F.lit("share_other"))
    counts = (obs.where(F.col("organization").isNotNull())
                 .groupBy("organization", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n")))
    wide = counts.groupBy("organization").pivot("bucket", values).agg(F.first("n")).na.fill(0)
    total = sum(map(F.col, values), F.lit(0))
    return wide.select("organization", total.alias("repos"),
                       *[(F.col(v) / total).alias(v) for v in values])


def name_tokens(name: str = "name", organization: str = "organization") -> F.Column:
    """Lower-cased words of a repository name, plus one token for its organization."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col(name), F.lit(""))), r"[^a-z0-9+#]+"),
                     lambda t: F.length(t) > 0)
    org = F.array(F.concat(F.lit("org:"), F.coalesce(F.col(organization), F.lit(""))))
    return F.concat(words, org)


def activity_features(obs: DataFrame, as_of: F.Column) -> DataFrame:
    """Numeric features of an observation: staleness and age in days at ``as_of``, and
    log-scaled popularity and size."""
    def days(c):
        return (F.unix_micros(as_of) - F.unix_micros(F.col(c))) / F.lit(MICROS_PER_DAY)

    def log1p(c):
        return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))

    return obs.select(
        "*",
        F.coalesce(days("updated_at"), F.lit(3650.0)).alias("f_stale_days"),
        F.coalesce(days("created_at"), F.lit(3650.0)).alias("f_age_days"),
        log1p("stargazers_count").alias("f_log_stars"),
        log1p("forks_count").alias("f_log_forks"),
        log1p("open_issues_count").alias("f_log_issues"),
        log1p("size").alias("f_log_size"),
        F.coalesce((F.col("visibility") == "private").cast("double"), F.lit(0.0)).alias("f_private"),
    )


ACTIVITY_FEATURES = ["f_stale_days", "f_age_days", "f_log_stars", "f_log_forks", "f_log_issues",
                     "f_log_size", "f_private"]
