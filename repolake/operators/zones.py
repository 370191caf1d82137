"""Writers and readers of the lake's zones: raw snapshot, history, analytics, table.

All zones are Parquet datasets. The history and the analytics dataset are
partitioned by ``processed_at``, so date-bounded reads touch only those folders.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Callable, Collection
from dataclasses import replace
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolake.lake import mounted_path, numbered_folders, path_exists
from repolake.operators.commits import Part, commit, committed, file_in_part
from repolake.operators.lookup import bounded_lookup
from repolake.schemas import CURATED_FIELDS, CURATED_SCHEMA, RAW_SCHEMA

PARTITION_COLUMN = "processed_at"
BATCH_COLUMN = "batch"
# Stands for the run of a batch that was moved here from an earlier lake's history.
IMPORTED_RUN = 0


def write_raw_snapshot(records: DataFrame, path: str) -> bool:
    """Replace the raw snapshot with ``records``; with no records write nothing.

    Returns whether a snapshot was written. An empty batch keeps the previous
    snapshot, so a listing outage never wipes the last good data.
    """
    if records.isEmpty():
        return False
    records.write.mode("overwrite").parquet(path)
    return True


def read_raw_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The raw snapshot, read by its own footer and then typed as the raw schema."""
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def append_history(batch: DataFrame, path: str, mode: str = "append", run_id: int | None = None,
                   keep_runs: Collection[int] = ()) -> None:
    """Add curated rows to the history, in folders by ``processed_at`` and batch; readers see all
    of them at once, or none if the write fails.

    Rows of several runs, told by a column ``run_id``, become a batch each; otherwise ``run_id``
    may name their run. ``mode="append"`` adds the rows, so a rerun adds them again.
    ``mode="replace_dates"`` replaces the rows of the dates present, and ``mode="replace_runs"``
    those of the runs present, which makes reruns idempotent. Batches of ``keep_runs`` always stay.
    """
    if mode not in ("append", "replace_dates", "replace_runs"):
        raise ValueError(f"unknown mode {mode!r}")
    spark, write = batch.sparkSession, uuid.uuid4().hex[:12]
    run = F.col("run_id") if "run_id" in batch.columns else F.lit(run_id)
    name = F.concat_ws("_", *[F.coalesce(c.cast("string"), F.lit("none")) for c in (run, F.col(PARTITION_COLUMN))], F.lit(write))
    (batch.select(*CURATED_FIELDS, name.alias(BATCH_COLUMN))
          .write.mode("append").partitionBy(PARTITION_COLUMN, BATCH_COLUMN).parquet(path))
    new = [name for name in _batch_names(spark, path) if name.endswith(write)]
    held = history_parts(spark, path)
    place = {"append": None, "replace_runs": 0, "replace_dates": 1}[mode]
    if place is not None:
        replaced = {name.split("_")[place] for name in new}
        if mode == "replace_dates" and any(not p.name for p in held):
            old = (_scan_history(spark, path).where((F.col(BATCH_COLUMN) == "") & F.coalesce(F.col(PARTITION_COLUMN).cast("string"), F.lit("none")).isin(replaced))
                   .select(file_in_part("file_path")).distinct().collect())
            held = [p if p.name else replace(p, without=(*p.without, *(r[0] for r in old))) for p in held]
        held = [p for p in held if not p.name or p.run_id in keep_runs or p.name.split("_")[place] not in replaced]
    commit(spark, path, [*held, *map(_batch_part, new)])


def _batch_part(name: str) -> Part:
    run = name.split("_")[0]
    return Part(name, None if run == "none" else int(run))


def _batch_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the batches that lie in a history's folders, whether they count or not."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{PARTITION_COLUMN}=*/{BATCH_COLUMN}=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return [status.getPath().getName().split("=", 1)[1] for status in found]


def has_history(spark: SparkSession, path: str) -> bool:
    """Whether a history was written at ``path``, be it an empty one."""
    return committed(spark, path) is not None or bool(history_parts(spark, path))


def history_parts(spark: SparkSession, path: str) -> list[Part]:
    """The batches that a history holds. Files written without a log, directly in the date
    folders, are one batch without a name."""
    parts = committed(spark, path)
    if parts is None:
        return [Part("", version=0)] if path_exists(spark, path) and not _batch_names(spark, path) else []
    return parts


def _scan_history(spark: SparkSession, path: str) -> DataFrame:
    """Every row that counts, with its batch, file and file size."""
    parts = history_parts(spark, path)
    where = [F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_bytes")]
    named, reader = [p.name for p in parts if p.name], spark.read.option("basePath", path)
    plain = len(named) < len(parts)
    scans = []
    if named:
        schema = T.StructType(CURATED_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.StringType())])
        source = f"{path}/{PARTITION_COLUMN}=*/{BATCH_COLUMN}=*" if plain else path
        scans.append(reader.schema(schema).parquet(source).where(F.col(BATCH_COLUMN).isin(named)).select("*", *where))
    if plain:
        source = f"{path}/{PARTITION_COLUMN}=*/*.parquet" if named else path
        scans.append(reader.schema(CURATED_SCHEMA).parquet(source).select("*", F.lit("").alias(BATCH_COLUMN), *where))
    if not scans:
        return spark.createDataFrame([], T.StructType(CURATED_SCHEMA.fields)).select(
            "*", F.lit("").alias(BATCH_COLUMN), F.lit("").alias("file_path"), F.lit(0).cast("long").alias("file_bytes"))
    rows, without = reduce(DataFrame.unionByName, scans), [f for p in parts for f in p.without]
    return rows.where(~file_in_part("file_path").isin(without)) if without else rows


def history_runs(spark: SparkSession, path: str) -> DataFrame:
    """``(run_id, rows, held_at, held)``: rows and date of each run's batch in the history. Only
    folder names and file footers are read."""
    run = F.substring_index(BATCH_COLUMN, "_", 1).try_cast("bigint")
    return (_scan_history(spark, path).groupBy(run.alias("run_id"), F.col(PARTITION_COLUMN).alias("held_at"))
            .agg(F.count(F.lit(1)).alias("rows")).withColumn("held", F.lit(True)))


# Most files of a dataset that are left out by name. Beyond it, parts are rewritten whole.
MAX_REPLACED_FILES = 1_000


def _replaced_files(rows: DataFrame, part: str) -> tuple[DataFrame, list[tuple[str, str]], bool]:
    """What must be written again so that the rows marked ``gone`` can go: the other rows of their
    files, and these files with their part; or of their whole parts (then True), if there are many."""
    hit = rows.where("gone").select(F.col(part).cast("string").alias(part), file_in_part("file_path").alias("file")).distinct()
    files = [tuple(r) for r in hit.limit(MAX_REPLACED_FILES + 1).collect()]
    whole = len(files) > MAX_REPLACED_FILES
    if whole:
        names = [r[0] for r in hit.select(part).distinct().collect()]
        files, touched = [(name, "") for name in names], F.col(part).cast("string").isin(names)
    else:
        touched = file_in_part("file_path").isin([f for _, f in files])
    return rows.where(touched & ~F.col("gone")), files, whole


def _without(parts: list[Part], files: list[tuple[str, str]], whole: bool) -> list[Part]:
    """``parts`` without the files, or without the parts that they lie in."""
    if whole:
        return [p for p in parts if p.name not in {name for name, _ in files}]
    return [replace(p, without=(*p.without, *(f for name, f in files if name == p.name))) for p in parts]


def remove_from_history(spark: SparkSession, path: str, mark: Callable[[DataFrame], DataFrame]) -> bool:
    """Remove rows from the history in one step; returns whether there were any.

    ``mark`` adds a column ``gone`` (never null) to the rows. Files without such a row stay as they
    are; of the others, the remaining rows are written to a new batch of the same run and date.
    """
    left, files, whole = _replaced_files(mark(_scan_history(spark, path)), BATCH_COLUMN)
    if not files:
        return False
    parts, write = history_parts(spark, path), uuid.uuid4().hex[:12]
    run = F.when(F.col(BATCH_COLUMN) == "", F.lit("none")).otherwise(F.substring_index(BATCH_COLUMN, "_", 1))
    name = F.concat_ws("_", run, F.coalesce(F.col(PARTITION_COLUMN).cast("string"), F.lit("none")), F.lit(write))
    (left.select(*CURATED_FIELDS, name.alias(BATCH_COLUMN))
         .write.mode("append").partitionBy(PARTITION_COLUMN, BATCH_COLUMN).parquet(path))
    # A batch in place of another is no news to publish, so it keeps the other's version.
    versions = {p.run_id: p.version for p in sorted(parts, key=lambda p: p.version)}
    new = [replace(p, version=versions.get(p.run_id, 0)) for p in
           map(_batch_part, filter(lambda n: n.endswith(write), _batch_names(spark, path)))]
    commit(spark, path, [*_without(parts, files, whole), *new])
    return True


def remove_from_analytics(spark: SparkSession, path: str, mark: Callable[[DataFrame], DataFrame]) -> bool:
    """Remove rows from the analytics dataset in one step; returns whether there were any.

    As :func:`remove_from_history`, with the remaining rows in a publish of their own. Tables over
    earlier publishes can't be made any more, as they would lack those rows.
    """
    left, files, whole = _replaced_files(mark(_scan_analytics(spark, path)), PUBLISH_COLUMN)
    if not files:
        return False
    parts, number = analytics_parts(spark, path), _publish_numbers(spark, path)[-1] + 1
    left.select(*CURATED_FIELDS).write.partitionBy(PARTITION_COLUMN).parquet(f"{path}/{PUBLISH_COLUMN}={number}")
    newest = max(p.version for p in parts)
    commit(spark, path, [*_without(parts, files, whole), Part(str(number), version=newest)])
    return True


def union_batches(history: DataFrame, batch: DataFrame) -> DataFrame:
    """History plus a batch, matched by column name; repeats are kept and a missing column
    is an error (an INT column from an older batch widens to the declared type)."""
    def typed(df):
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in CURATED_SCHEMA.fields])
    return typed(history).unionByName(typed(batch), allowMissingColumns=False)


def read_history(spark: SparkSession, path: str, date_from=None, date_to=None, runs=None) -> DataFrame:
    """The curated history, optionally only dates in ``[date_from, date_to]``, or only ``runs``.

    The date bounds are partition filters: folders outside the range are never listed
    for reading.
    """
    df = _scan_history(spark, path)
    if date_from is not None:
        df = df.where(F.col(PARTITION_COLUMN) >= F.lit(str(date_from)).cast("date"))
    if date_to is not None:
        df = df.where(F.col(PARTITION_COLUMN) <= F.lit(str(date_to)).cast("date"))
    if runs is not None:
        df = df.where(F.col(BATCH_COLUMN).isin([p.name for p in history_parts(spark, path) if p.run_id in runs]))
    return df.select(*CURATED_FIELDS)


def history_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file of a curated history: its date, path, bytes and rows.

    Uses the file source's hidden ``_metadata`` column, so no data column is read:
    Parquet answers the row counts from its footers.
    """
    return (_scan_history(spark, path).select(PARTITION_COLUMN, "file_path", "file_bytes")
              .groupBy(PARTITION_COLUMN, "file_path")
              .agg(F.max("file_bytes").alias("file_bytes"), F.count(F.lit(1)).alias("rows")))


def batch_files(spark: SparkSession, path: str) -> dict[int | None, list[str]]:
    """The data files of each run's batches in the history (None: batches that name no run)."""
    run_of = {p.name: p.run_id for p in history_parts(spark, path)}
    files: dict[int | None, list[str]] = {}
    for row in _scan_history(spark, path).select(BATCH_COLUMN, "file_path").distinct().collect():
        files.setdefault(run_of[row[BATCH_COLUMN]], []).append(row.file_path)
    return files


def compact(history: DataFrame, target: str, files_per_date: int = 1) -> None:
    """Rewrite a curated history at ``target`` with at most ``files_per_date`` files per date.

    Rows are spread over ``files_per_date`` slots per date by a hash of the whole row
    (deterministic, so a retried task writes the same rows), then shuffled by
    (date, slot): every slot lands in one task and so in one file.
    """
    if files_per_date < 1:
        raise ValueError("files_per_date must be at least 1")
    slot = F.pmod(F.xxhash64(*[F.col(c) for c in CURATED_FIELDS]), F.lit(files_per_date))
    spread = history.withColumn("_slot", slot)
    n_dates = history.select(PARTITION_COLUMN).distinct().count()
    parts = max(1, n_dates * files_per_date)
    (spread.repartition(parts, PARTITION_COLUMN, "_slot")
           .drop("_slot")
           .write.mode("errorifexists")
           .option("maxRecordsPerFile", 0)
           .partitionBy(PARTITION_COLUMN)
           .parquet(target))


# Size a compacted file should reach: Spark's default split size for file scans.
TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_to_size(spark: SparkSession, source: str, target: str,
                    target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite the curated history at ``source`` into ``target`` in files of about
    ``target_file_bytes``.

    Each date gets ``ceil(bytes / target_file_bytes)`` slots (at least one), measured
    from its files' sizes without reading data; rows are spread over their date's slots
    by a hash of the whole row, and each slot is shuffled to one task. A hot date is so
    written by many tasks in parallel, and a small date still becomes one file.
    """
    if target_file_bytes < 1:
        raise ValueError("target_file_bytes must be at least 1")
    slots = F.greatest(F.lit(1), F.ceil(F.col("_bytes") / F.lit(target_file_bytes))).cast("int")
    per_date = (history_files(spark, source).groupBy(PARTITION_COLUMN)
                .agg(F.sum("file_bytes").alias("_bytes"))
                .select(F.col(PARTITION_COLUMN).alias("_date"), slots.alias("_slots")))
    earlier = Window.orderBy("_date").rowsBetween(Window.unboundedPreceding, -1)
    plan = bounded_lookup(per_date.withColumn(
        "_first", F.coalesce(F.sum("_slots").over(earlier), F.lit(0)).cast("int")))
    total = plan.agg(F.sum("_slots")).first()[0]
    history = read_history(spark, source)
    if not total:
        history.write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(target)
        return
    slot = F.col("_first") + F.pmod(F.xxhash64(*[F.col(c) for c in CURATED_FIELDS]), F.col("_slots"))
    (history.join(plan, history[PARTITION_COLUMN].eqNullSafe(plan["_date"]))
            .withColumn("_slot", slot)
            .repartition(int(total), "_slot")
            .select(*CURATED_FIELDS)
            .write.mode("errorifexists")
            .option("maxRecordsPerFile", 0)
            .partitionBy(PARTITION_COLUMN)
            .parquet(target))


PUBLISH_COLUMN = "publish"


def _publish_numbers(spark: SparkSession, path: str, committed_only: bool = False) -> list[int]:
    """Numbers of the publish folders under ``path``."""
    return numbered_folders(spark, path, PUBLISH_COLUMN, committed_only)


def analytics_parts(spark: SparkSession, path: str) -> list[Part]:
    """The publishes that an analytics dataset holds, by number. Publishes written without a log
    count if their write left its mark."""
    parts = committed(spark, path)
    if parts is None:
        return [Part(str(n), version=0) for n in _publish_numbers(spark, path, committed_only=True)]
    return sorted(parts, key=lambda p: int(p.name))


def _which_count(parts: list[Part]) -> Column:
    """Whether a row of the analytics dataset lies in one of ``parts``."""
    counts = F.col(PUBLISH_COLUMN).isin([int(p.name) for p in parts])
    without = [f for p in parts for f in p.without]
    return counts & ~file_in_part().isin(without) if without else counts


def append_analytics(history: DataFrame, path: str, version: int = 0, files: Collection[str] = ()) -> int:
    """Append the whole curated history to the analytics dataset; returns the publish number.

    Each publish lands in its own folder ``publish=<n>``, partitioned by ``processed_at``
    inside. Earlier publishes are never touched, and a failed append never counts, so every
    publish number names a fixed set of rows. ``version`` notes which version of the history it is.

    ``files`` may name the history's data files that hold exactly these rows (:func:`batch_files`).
    In a folder that all machines mount they are copied as they are, which is many times faster than
    encoding the rows again; on other file systems the rows are written.
    """
    spark = history.sparkSession
    number = (_publish_numbers(spark, path) or [0])[-1] + 1
    held = analytics_parts(spark, path)
    folder = f"{path}/{PUBLISH_COLUMN}={number}"
    mounted = mounted_path(spark, folder)
    if files and mounted and all(urlsplit(f).scheme == "file" for f in files):
        _copy_files(spark, files, mounted)
    else:
        (history.select(*CURATED_FIELDS).write.mode("errorifexists")
                .partitionBy(PARTITION_COLUMN).parquet(folder))
    commit(spark, path, [*held, Part(str(number), version=version)])
    return number


def _copy_files(spark: SparkSession, files: Collection[str], folder: str) -> None:
    """Copy data files of the history's batches into the date folders of ``folder``, in parallel."""
    def copy(file: str) -> None:
        source = unquote(urlsplit(file).path)
        date, batch, name = source.split("/")[-3:]
        os.makedirs(f"{folder}/{date}", exist_ok=True)
        # Readers skip names with an underscore, so a copy that was cut short is never read.
        part = f"{folder}/{date}/_{uuid.uuid4().hex}"
        shutil.copyfile(source, part)
        # Batches of one date may have files of the same name.
        os.replace(part, f"{folder}/{date}/{batch.split('=', 1)[1]}-{name}")

    tasks = min(len(files), 4 * spark.sparkContext.defaultParallelism)
    spark.sparkContext.parallelize(files, tasks).foreach(copy)


def _scan_analytics(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
    parts = [p for p in analytics_parts(spark, path) if upto is None or int(p.name) <= upto]
    schema = T.StructType(CURATED_SCHEMA.fields + [T.StructField(PUBLISH_COLUMN, T.IntegerType())])
    if not parts:
        return spark.createDataFrame([], schema).select("*", F.lit("").alias("file_path"))
    rows = spark.read.schema(schema).parquet(path).where(_which_count(parts))
    return rows.select("*", F.col("_metadata.file_path").alias("file_path"))


def read_analytics(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
    """Every row of committed publishes of the analytics dataset (only up to ``upto`` if given)."""
    return _scan_analytics(spark, path, upto).select(*CURATED_FIELDS)


def analytics_versions(spark: SparkSession, path: str) -> DataFrame:
    """One row per publish folder of the analytics dataset: whether its write committed,
    the rows and processing dates it added, and ``table_rows``, the rows a table over
    the committed publishes up to it holds (what a rollback to that publish restores;
    NULL for a publish that did not commit, which no table can show).
    """
    numbers = _publish_numbers(spark, path)
    counted = {int(p.name) for p in analytics_parts(spark, path)}
    folders = spark.createDataFrame([(n, n in counted) for n in numbers],
                                    f"{PUBLISH_COLUMN} int, committed boolean")
    if not numbers:
        added = spark.createDataFrame([], f"{PUBLISH_COLUMN} int, rows bigint, dates bigint, "
                                          f"first_date date, last_date date")
    else:
        added = (_scan_analytics(spark, path).groupBy(PUBLISH_COLUMN).agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct(PARTITION_COLUMN).alias("dates"),
            F.min(PARTITION_COLUMN).alias("first_date"), F.max(PARTITION_COLUMN).alias("last_date")))
    upto = Window.orderBy(PUBLISH_COLUMN).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = folders.join(added, PUBLISH_COLUMN, "left").select(
        PUBLISH_COLUMN, "committed", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("dates", F.lit(0)).alias("dates"), "first_date", "last_date")
    cumulative = F.sum(F.when(F.col("committed"), F.col("rows")).otherwise(0)).over(upto)
    return out.withColumn("table_rows", F.when(F.col("committed"), cumulative))


def publish_view(spark: SparkSession, path: str, table: str, upto: int) -> DataFrame:
    """Drop and recreate ``table`` as the analytics dataset up to publish ``upto``, copying nothing.

    The table is a view over the immutable publish folders whose writes committed,
    listed by number, so replacing it is a catalog operation however large the
    dataset; later appends, and folders of failed ones, never change what it shows.
    """
    parts = analytics_parts(spark, path)
    shown = [p for p in parts if int(p.name) <= int(upto)]
    if str(upto) not in [p.name for p in shown]:
        raise RuntimeError(f"publish {upto} under {path} did not commit")
    if len(shown) < len(parts) and any(p.without for p in shown):
        raise RuntimeError(f"rows were removed from {path} after publish {upto}; it can't be shown alone")
    # An unreadable dataset raises here, before the old table goes.
    if read_analytics(spark, path, upto).isEmpty():  # publishes without a row leave no file to read
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in CURATED_SCHEMA.fields)
        rows = f"SELECT {columns} WHERE false"
    else:
        columns = ", ".join(f"`{c}`" for c in CURATED_FIELDS)
        location = path.replace("`", "``")
        rows = (f"SELECT {columns} FROM parquet.`{location}` "
                f"WHERE {PUBLISH_COLUMN} IN ({', '.join(p.name for p in shown)})")
        if without := ", ".join(f"'{f}'" for p in shown for f in p.without):
            rows += f" AND substring_index(_metadata.file_path, '/', -3) NOT IN ({without})"
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType != "VIEW":
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS {rows}")
    return spark.table(table)


def replace_table(spark: SparkSession, dataset: DataFrame, table: str, versions_dir: str) -> DataFrame:
    """Drop and recreate catalog table ``table`` holding exactly the rows of ``dataset``.

    The rows are first written to a new version folder; only after that write
    succeeds is the table dropped and created over the new folder. A failed write
    raises and leaves the previous table as it was.
    """
    location = f"{versions_dir.rstrip('/')}/{table}/v-{uuid.uuid4().hex}"
    dataset.select(*CURATED_FIELDS).write.mode("errorifexists").parquet(location)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CURATED_SCHEMA.fields)
    if spark.catalog.tableExists(table):
        kind = "VIEW" if spark.catalog.getTable(table).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{location}'")
    return spark.table(table)
