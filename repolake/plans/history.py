"""Curate: raw records to the curated history, and maintenance of that history."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolake.lake import Lake
from repolake.operators.curate import curate, curate_runs
from repolake.operators.lookup import bounded_lookup, keep_values
from repolake.operators.zones import (
    PARTITION_COLUMN, TARGET_FILE_BYTES, append_analytics, append_history, batch_files, compact,
    compact_to_size, has_history, history_files, publish_view, read_history,
)
from repolake.plans.sql_parts import BACKFILL_CTE_SQL, CURATED_COLUMNS_SQL
from repolake.schemas import CURATED_FIELDS
from repolake.sources.tables import read_repo_snapshots, read_scan_runs

log = logging.getLogger(__name__)


def run_date_of(scan_runs: DataFrame, run_id):
    """The date of one scan run."""
    row = scan_runs.where(F.col("run_id") == F.lit(run_id)).select("run_date").first()
    if row is None:
        raise ValueError(f"run {run_id} is not in scan_runs")
    return row[0]


def curate_batch(spark: SparkSession, data_dir: str, run_id=None, lake: Lake | None = None) -> DataFrame:
    """Curate every stored record of one run (default: the earliest stored run) as one batch.

    The batch is appended to the history partitioned by ``processed_at``; earlier
    history rows are not touched. Returns the rows of this batch only, also where other runs
    share its date.
    """
    lake = lake or Lake.fresh(spark, "curate")
    snapshots = read_repo_snapshots(spark, data_dir)
    if run_id is None:
        run_id = snapshots.agg(F.min("run_id")).first()[0]
    run_date = run_date_of(read_scan_runs(spark, data_dir), run_id)
    batch = curate(snapshots.where(F.col("run_id") == F.lit(run_id)), run_date)
    append_history(batch, lake.history, run_id=run_id)
    return batch


def backfill(spark: SparkSession, data_dir: str, keep_run_id: bool = False) -> DataFrame:
    """Every stored run curated as its own batch (not yet written)."""
    return curate_runs(read_repo_snapshots(spark, data_dir), read_scan_runs(spark, data_dir), keep_run_id=keep_run_id)


def backfill_history(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Build the whole curated history from all stored runs and return it as stored."""
    lake = lake or Lake.fresh(spark, "backfill")
    append_history(backfill(spark, data_dir, keep_run_id=True), lake.history)
    return read_history(spark, lake.history)


def ensure_history(spark: SparkSession, data_dir: str, lake: Lake) -> None:
    """Fill an empty lake's history with every stored run; leave a history that exists alone."""
    if not has_history(spark, lake.history):
        append_history(backfill(spark, data_dir, keep_run_id=True), lake.history)


def latest_run_per_date(snapshots: DataFrame, scan_runs: DataFrame) -> DataFrame:
    """``(run_id, run_date)`` of the greatest stored run of each date."""
    stored = snapshots.select("run_id").distinct()
    dated = stored.join(bounded_lookup(scan_runs.select("run_id", "run_date")), "run_id")
    return dated.groupBy("run_date").agg(F.max("run_id").alias("run_id"))


def history_replace_dates(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Idempotent history: each date holds only the batch of its latest run.

    Applying the runs in ascending order, each replacing its date, ends with the
    latest run of every date; that final state is written in one job, which replaces
    only the dates present. Rerunning writes the same rows again, never duplicates.
    """
    lake = lake or Lake.fresh(spark, "replace-dates")
    snapshots = read_repo_snapshots(spark, data_dir)
    scan_runs = read_scan_runs(spark, data_dir)
    kept = keep_values(snapshots, "run_id", latest_run_per_date(snapshots, scan_runs).select("run_id"))
    append_history(curate_runs(kept, scan_runs, keep_run_id=True), lake.history, mode="replace_dates")
    return read_history(spark, lake.history)


def compact_history(spark: SparkSession, data_dir: str, files_per_date: int | None = 1,
                    target_file_bytes: int = TARGET_FILE_BYTES, lake: Lake | None = None) -> DataFrame:
    """Rewrite the stored history into fewer, larger files; returns the rows read back.

    Each date gets at most ``files_per_date`` files; with None, it gets files of about
    ``target_file_bytes`` instead, so that many tasks write a large date. Writes to a new
    folder beside the history.
    """
    lake = lake or Lake.fresh(spark, "compact")
    ensure_history(spark, data_dir, lake)
    target = lake.path("curated", f"history-compacted-{uuid.uuid4().hex[:12]}")
    if files_per_date is None:
        compact_to_size(spark, lake.history, target, target_file_bytes)
    else:
        compact(read_history(spark, lake.history), target, files_per_date)
    return read_history(spark, target)


def history_partition_files(spark: SparkSession, data_dir: str,
                            target_file_bytes: int = TARGET_FILE_BYTES,
                            lake: Lake | None = None) -> DataFrame:
    """Per processing-date folder of the history: files, rows, bytes and mean file size,
    with the number of files compaction should leave (``ceil(bytes / target)``, at least
    one) and whether the date needs compacting.

    With a ``lake`` its stored history is measured; without one, the history that
    backfilling every stored run gives is written to a fresh lake and measured there.
    """
    if lake is None:
        lake = Lake.fresh(spark, "files")
        ensure_history(spark, data_dir, lake)
    per_file = history_files(spark, lake.history)
    target = F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_file_bytes))).cast("bigint")
    return (per_file.groupBy(PARTITION_COLUMN)
                    .agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"),
                         F.sum("file_bytes").alias("bytes"))
                    .withColumn("avg_file_bytes", (F.col("bytes") / F.col("files")).cast("bigint"))
                    .withColumn("target_files", target)
                    .withColumn("needs_compaction", F.col("files") > F.col("target_files")))


def history_range(spark: SparkSession, data_dir: str, date_from="2024-03-08",
                  date_to="2024-03-14", lake: Lake | None = None) -> DataFrame:
    """History rows with ``processed_at`` in ``[date_from, date_to]``, read by partition.

    Without a ``lake`` that holds a history, only the runs of those dates are curated.
    """
    if lake is None or not has_history(spark, lake.history):
        dates = read_scan_runs(spark, data_dir).where(
            F.col("run_date").between(F.lit(str(date_from)).cast("date"), F.lit(str(date_to)).cast("date")))
        snapshots = keep_values(read_repo_snapshots(spark, data_dir), "run_id", dates.select("run_id"))
        return curate_runs(snapshots, dates)
    return read_history(spark, lake.history, date_from, date_to)


def history_preview(spark: SparkSession, data_dir: str, n: int = 20,
                    lake: Lake | None = None) -> DataFrame:
    """The first ``n`` history rows ordered by id, processed_at, then every other column.

    Ascending, NULLs first: a repeatable preview. Spark takes the top ``n`` per
    partition and merges them, without sorting the history. With a ``lake`` the stored
    history is previewed; without one, the history that backfilling every stored run
    gives, computed without writing it.
    """
    history = read_history(spark, lake.history) if lake else backfill(spark, data_dir)
    order = ["id", "processed_at"] + [c for c in CURATED_FIELDS if c not in ("id", "processed_at")]
    return history.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def history_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows per processing date, repeats counted.

    Every stored record becomes one history row dated by its run, so this is the
    stored records per run summed per run date; nothing wide is shuffled.
    """
    per_run = read_repo_snapshots(spark, data_dir).groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    dates = bounded_lookup(read_scan_runs(spark, data_dir).select("run_id", "run_date"))
    return (per_run.join(dates, "run_id")
                   .groupBy(F.col("run_date").alias(PARTITION_COLUMN))
                   .agg(F.sum("n").cast("bigint").alias("n_rows")))


def language_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records per run and exact language (NULL languages excluded)."""
    s = read_repo_snapshots(spark, data_dir)
    return (s.where(F.col("language").isNotNull())
             .groupBy("run_id", "language")
             .agg(F.count(F.lit(1)).alias("n_rows")))


def batch_copies(snapshots: DataFrame) -> DataFrame:
    """Per stored run: its batch size and how many copies an append-everything publisher keeps.

    With ``k`` runs published in ascending order, each publish appending the whole
    history, batch ``i`` is held ``k - i + 1`` times.
    """
    per_run = snapshots.groupBy("run_id").agg(F.count(F.lit(1)).alias("batch_rows"))
    small = bounded_lookup(per_run)
    order = Window.orderBy(F.col("run_id").desc())
    copies = F.row_number().over(order).cast("int")
    return (small.withColumn("copies", copies)
                 .withColumn("dataset_rows", F.col("batch_rows") * F.col("copies")))


def analytics_replay(spark: SparkSession, data_dir: str, lake: Lake | None = None,
                     table: str = "repos") -> DataFrame:
    """What the analytics dataset holds after curating and publishing every stored run in order.

    All runs are curated in one job, each as its own batch of the history. Then the history as of
    each run is appended to the analytics dataset and ``table`` is replaced, run by run, so the
    dataset holds batch ``i`` of ``k`` exactly ``k - i + 1`` times. Returns the per-run summary.

    Each batch is encoded once, in few files, and its copies are made of these files.
    """
    lake = lake or Lake.fresh(spark, "replay")
    snapshots = read_repo_snapshots(spark, data_dir)
    summary = bounded_lookup(batch_copies(snapshots))
    append_history(backfill(spark, data_dir, keep_run_id=True).hint("rebalance", "run_id"), lake.history)
    of_run = batch_files(spark, lake.history)
    so_far, files = [], []
    for row in summary.select("run_id").orderBy("run_id").collect():
        so_far.append(row.run_id)
        files += of_run[row.run_id]
        number = append_analytics(read_history(spark, lake.history, runs=so_far), lake.analytics, files=files)
        publish_view(spark, lake.analytics, table, number)
    return summary.select("run_id", "batch_rows", "copies", "dataset_rows")


# DuckDB reference SQL of the history jobs (see repolake.plans.sql_parts).
BACKFILL_HISTORY_SQL = f"""
WITH {BACKFILL_CTE_SQL}
SELECT {CURATED_COLUMNS_SQL} FROM backfill"""

CURATE_BATCH_SQL = f"""
WITH {BACKFILL_CTE_SQL}
SELECT {CURATED_COLUMNS_SQL} FROM backfill
WHERE run_id = (SELECT min(run_id) FROM repo_snapshots)"""

HISTORY_REPLACE_DATES_SQL = f"""
WITH {BACKFILL_CTE_SQL}
SELECT {CURATED_COLUMNS_SQL} FROM backfill
WHERE run_id IN (SELECT max(run_id) FROM backfill GROUP BY processed_at)"""

HISTORY_RANGE_SQL = f"""
WITH {BACKFILL_CTE_SQL}
SELECT {CURATED_COLUMNS_SQL} FROM backfill
WHERE processed_at BETWEEN DATE '2024-03-08' AND DATE '2024-03-14'"""

HISTORY_PREVIEW_SQL = f"""
WITH {BACKFILL_CTE_SQL}
SELECT {CURATED_COLUMNS_SQL} FROM backfill
ORDER BY id NULLS FIRST, processed_at NULLS FIRST, organization NULLS FIRST, name NULLS FIRST,
         language NULLS FIRST, created_at NULLS FIRST, updated_at NULLS FIRST, size NULLS FIRST,
         stargazers_count NULLS FIRST, watchers_count NULLS FIRST, forks_count NULLS FIRST,
         open_issues_count NULLS FIRST, archived NULLS FIRST, disabled NULLS FIRST,
         visibility NULLS FIRST, language_count NULLS FIRST
LIMIT 20"""

HISTORY_COUNTS_BY_DATE_SQL = """
SELECT r.run_date AS processed_at, count(*) AS n_rows
FROM repo_snapshots s JOIN scan_runs r USING (run_id)
GROUP BY r.run_date"""

LANGUAGE_FREQUENCY_SQL = """
SELECT run_id, language, count(*) AS n_rows
FROM repo_snapshots WHERE language IS NOT NULL
GROUP BY run_id, language"""

ANALYTICS_REPLAY_SQL = """
WITH per_run AS (SELECT run_id, count(*) AS batch_rows FROM repo_snapshots GROUP BY run_id)
SELECT run_id, batch_rows,
       CAST(row_number() OVER (ORDER BY run_id DESC) AS INTEGER) AS copies,
       batch_rows * row_number() OVER (ORDER BY run_id DESC) AS dataset_rows
FROM per_run"""
