"""Mending a damaged history, and moving the history of an earlier lake into this one."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolake.functions.columns import owner_organization
from repolake.lake import Lake
from repolake.operators.lookup import bounded_lookup, materialize
from repolake.operators.zones import (
    BATCH_COLUMN, IMPORTED_RUN, PARTITION_COLUMN, append_history, history_parts, read_history, remove_from_history,
)
from repolake.plans.history import backfill
from repolake.plans.sql_parts import BACKFILL_CTE_SQL, CURATED_COLUMNS_SQL
from repolake.schemas import CURATED_FIELDS, CURATED_SCHEMA
from repolake.sources.tables import read_repo_snapshots


def _dated(dates: Iterable) -> Column:
    """Whether a row is of one of ``dates``, where None stands for rows without a date."""
    dates = list(dates)
    known = F.coalesce(F.col(PARTITION_COLUMN).isin([d for d in dates if d is not None]), F.lit(False))
    return known | F.col(PARTITION_COLUMN).isNull() if None in dates else known


def _dates_that_differ(held: DataFrame, expected: DataFrame) -> list:
    """Dates on which two histories hold different rows, told by row counts and sums of row hashes, so
    that no row is shuffled."""
    row = F.xxhash64(*CURATED_FIELDS, *[F.col(c).isNull() for c in CURATED_FIELDS]).cast("decimal(20,0)")
    sums = [rows.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("hashes"))
            for rows in (held, expected)]
    both = sums[0].unionByName(sums[1]).groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("sides"), F.countDistinct("rows", "hashes").alias("kinds"))
    return [r[0] for r in both.where("sides = 1 OR kinds > 1").select(PARTITION_COLUMN).collect()]


def compare_histories(held: DataFrame, expected: DataFrame) -> DataFrame:
    """``(processed_at, stored_rows, expected_rows, missing_rows, surplus_rows)`` for each date on which
    ``held`` differs from ``expected``. Repeats count: each row matches at most one other."""
    sides = [rows.select(*CURATED_FIELDS, F.lit(stored).alias("stored"), F.lit(1 - stored).alias("expected"))
             for rows, stored in ((held, 1), (expected, 0))]
    counted = sides[0].unionByName(sides[1]).groupBy(*CURATED_FIELDS).agg(
        F.sum("stored").alias("stored"), F.sum("expected").alias("expected"))
    more = F.col("stored") - F.col("expected")
    return counted.groupBy(PARTITION_COLUMN).agg(
        F.sum("stored").alias("stored_rows"), F.sum("expected").alias("expected_rows"),
        F.sum(F.greatest(-more, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(more, F.lit(0))).alias("surplus_rows")).where("missing_rows + surplus_rows > 0")


def repair_history(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    """Find the dates where runs are missing, partial or doubled in the history, and mend them from the
    raw snapshots; returns what was found, by date (see :func:`compare_histories`).

    Only dates that differ are compared row by row and written again. Runs that the snapshots lack,
    such as landed ones that the daily run added, are left out of the comparison and stay. Damaged
    rows count until the mended ones are complete, so a repair that is killed loses nothing and a new
    call finishes it. A sound history is left alone. The next daily run publishes the mended one.
    """
    runs = {p.run_id for p in history_parts(spark, lake.history)}
    stored = {r.run_id for r in read_repo_snapshots(spark, data_dir).select("run_id").distinct().collect()}
    others = runs - stored - {None, IMPORTED_RUN}
    held = read_history(spark, lake.history, runs=runs - others)
    expected = backfill(spark, data_dir, keep_run_id=True)
    differ = _dated(_dates_that_differ(held, expected))
    found = materialize(compare_histories(held.where(differ), expected.where(differ)))
    rows = {r[PARTITION_COLUMN]: r.expected_rows for r in found.collect()}
    if any(rows.values()):
        append_history(expected.where(_dated(rows)), lake.history, mode="replace_dates", keep_runs=others)
    if unexpected := [date for date, n in rows.items() if not n]:
        ours = ~F.substring_index(BATCH_COLUMN, "_", 1).isin([str(run) for run in others])
        remove_from_history(spark, lake.history, lambda r: r.withColumn("gone", _dated(unexpected) & ours))
    return found


def _low_bits(number: Column) -> Column:
    """The low 32 bits of a number, read as a signed integer."""
    return F.shiftright(F.shiftleft(number.cast("long"), 32), 32)


def restore_ids(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Curated ``rows`` whose ids were cut to 32 bits, with the whole ids that ``snapshots`` hold.

    Where several repositories share the low 32 bits, organization and name decide; the id is null
    where they don't, or where no repository has these bits.
    """
    known = snapshots.where("id IS NOT NULL").select(
        _low_bits(F.col("id")).alias("low"), F.col("id").cast("long").alias("whole"),
        owner_organization("full_name").alias("owner"), F.col("name").alias("called")).distinct()
    only = F.when(F.min("whole") == F.max("whole"), F.min("whole"))
    by_bits = known.groupBy("low").agg(only.alias("whole"))
    shared = by_bits.where("whole IS NULL").select("low")
    by_name = known.join(shared, "low", "left_semi").groupBy(
        F.col("low").alias("bits"), "owner", "called").agg(only.alias("named"))
    named = ((F.col("low") == F.col("bits")) & F.col("organization").eqNullSafe(F.col("owner"))
             & F.col("rows.name").eqNullSafe(F.col("called")))
    return (rows.withColumn("low", _low_bits(F.col("id"))).alias("rows")
                .join(bounded_lookup(by_bits), "low", "left").join(bounded_lookup(by_name), named, "left")
                .withColumn("id", F.coalesce("whole", "named")).select(*[F.col(c) for c in CURATED_FIELDS]))


def import_old_history(spark: SparkSession, data_dir: str, old_file: str, lake: Lake | None = None) -> DataFrame:
    """Move a history kept in one unpartitioned Parquet file, with ids cut to 32 bits, into the lake's
    history partitioned by ``processed_at``; returns the rows as stored.

    Ids are made whole again from the raw snapshots (see :func:`restore_ids`); all other columns stay
    as they are. The old file is only read. Its rows appear in one step, as a batch of their own, so
    a repeated call, also after a killed one, adds no row twice. The daily run takes the runs in the
    raw snapshots for moved.
    """
    lake = lake or Lake.fresh(spark, "import")
    if IMPORTED_RUN not in {p.run_id for p in history_parts(spark, lake.history)}:
        old = spark.read.schema(CURATED_SCHEMA).parquet(old_file)
        append_history(restore_ids(old, read_repo_snapshots(spark, data_dir)), lake.history, run_id=IMPORTED_RUN)
    return read_history(spark, lake.history, runs=[IMPORTED_RUN])


# DuckDB reference SQL of an import: what a file of every stored run gives.
IMPORT_OLD_HISTORY_SQL = f"""
WITH {BACKFILL_CTE_SQL},
known AS (
    SELECT DISTINCT id, id & 4294967295 AS low, upper(split_part(full_name, '/', 1)) AS organization, name
    FROM repo_snapshots WHERE id IS NOT NULL
),
by_bits AS (SELECT low, min(id) AS id FROM known GROUP BY low HAVING count(DISTINCT id) = 1),
by_name AS (
    SELECT low, organization, name, min(id) AS id FROM known
    WHERE low NOT IN (SELECT low FROM by_bits) GROUP BY ALL HAVING count(DISTINCT id) = 1
),
moved AS (
    SELECT b.* REPLACE (coalesce(l.id, n.id) AS id) FROM backfill b
    LEFT JOIN by_bits l ON l.low = b.id & 4294967295
    LEFT JOIN by_name n ON n.low = b.id & 4294967295 AND n.organization IS NOT DISTINCT FROM b.organization
                       AND n.name IS NOT DISTINCT FROM b.name
)
SELECT {CURATED_COLUMNS_SQL} FROM moved"""
