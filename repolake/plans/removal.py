"""Removal of records from everything a lake has stored and published."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolake.lake import Lake
from repolake.operators.lookup import bounded_lookup
from repolake.operators.zones import read_analytics, read_history, remove_from_analytics, remove_from_history
from repolake.plans.history import ensure_history
from repolake.plans.publish import REPOS_TABLE, finish_publish
from repolake.plans.sql_parts import BACKFILL_CTE_SQL, CURATED_COLUMNS_SQL


def remove_everywhere(spark: SparkSession, lake: Lake, mark: Callable[[DataFrame], DataFrame],
                      table: str = REPOS_TABLE) -> None:
    """Remove the rows that ``mark`` gives a true ``gone`` from the history and the analytics dataset,
    then replace ``table``. Each step happens at once or not at all, and a new call goes on where a
    killed one stopped."""
    remove_from_history(spark, lake.history, mark)
    remove_from_analytics(spark, lake.analytics, mark)
    finish_publish(spark, lake, table)


def purge_organization(spark: SparkSession, data_dir: str, organization: str = "QUILLMARROW",
                       lake: Lake | None = None, table: str = REPOS_TABLE) -> DataFrame:
    """Remove one organization's records from the history, the analytics dataset and ``table``, as
    when it asks for that; returns the remaining history.

    Records without an organization go too if their repository has one of the organization's
    records. Those of a repository under another organization, before or after a transfer, stay.
    Language counts keep their value. The files lie around unread until the lake's owner deletes
    them. Only files that hold such records are written again. An empty lake is filled from all
    stored runs and published first.
    """
    lake = lake or Lake.fresh(spark, "purge")
    ensure_history(spark, data_dir, lake)
    finish_publish(spark, lake, table)
    own = F.col("organization") == F.lit(organization.upper())
    held = read_history(spark, lake.history).select("id", "organization").unionByName(
        read_analytics(spark, lake.analytics).select("id", "organization"))
    ids = bounded_lookup(held.where(own).select("id").distinct().withColumn("theirs", F.lit(True)))
    gone = F.coalesce(own, F.col("theirs"), F.lit(False))
    remove_everywhere(spark, lake, lambda rows: rows.join(ids, "id", "left").withColumn("gone", gone).drop("theirs"), table)
    return read_history(spark, lake.history)


def thin_history(spark: SparkSession, data_dir: str, keep_days: int = 14, lake: Lake | None = None,
                 table: str = REPOS_TABLE) -> DataFrame:
    """Keep every date of the last ``keep_days`` days and, before that, the last date of each week
    (Monday to Sunday); remove the others from the history, the analytics dataset and ``table``.

    Dates stay or go whole, with all their runs; rows without a date stay. Returns the remaining
    history. Every week that had rows still has some, so a second call removes nothing.
    """
    lake = lake or Lake.fresh(spark, "thin")
    ensure_history(spark, data_dir, lake)
    finish_publish(spark, lake, table)
    held = read_history(spark, lake.history).select("processed_at").unionByName(
        read_analytics(spark, lake.analytics).select("processed_at")).distinct()
    dates = sorted(r.processed_at for r in held.collect() if r.processed_at)
    last_of_week = {d.isocalendar()[:2]: d for d in dates}
    old = [d for d in dates if (dates[-1] - d).days >= keep_days and last_of_week[d.isocalendar()[:2]] != d]
    gone = F.coalesce(F.col("processed_at").isin(old), F.lit(False))
    remove_everywhere(spark, lake, lambda rows: rows.withColumn("gone", gone), table)
    return read_history(spark, lake.history)


# DuckDB reference SQL of the removals, with their default parameters (see repolake.plans.sql_parts).
PURGE_ORGANIZATION_SQL = f"""
WITH {BACKFILL_CTE_SQL}
SELECT {CURATED_COLUMNS_SQL} FROM backfill
WHERE organization <> 'QUILLMARROW'
   OR organization IS NULL AND id NOT IN (SELECT id FROM backfill WHERE organization = 'QUILLMARROW' AND id IS NOT NULL)
   OR organization IS NULL AND id IS NULL"""

THIN_HISTORY_SQL = f"""
WITH {BACKFILL_CTE_SQL}
SELECT {CURATED_COLUMNS_SQL} FROM backfill
WHERE processed_at IS NULL
   OR processed_at > (SELECT max(processed_at) FROM backfill) - INTERVAL 14 DAY
   OR processed_at IN (SELECT max(processed_at) FROM backfill GROUP BY date_trunc('week', processed_at))"""
