"""Streaming jobs: the lake's tables read as streams of arriving files.

Each job reads a table folder as a file stream through an exactly-once sink (see
:mod:`repolake.streaming.sinks`) and returns the sink's current content. By default
it processes everything available and stops; run again with the same lake, it
resumes from its checkpoint and only processes files that arrived since. With
``processing_time`` (such as ``"1 minute"``) the query keeps running on that
trigger; find it in ``spark.streams.active`` to stop it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolake.lake import Lake
from repolake.operators.curate import STANDARD_FIELDS, finish_runs, standardize
from repolake.operators.lookup import bounded_lookup, keep_values, materialize
from repolake.operators.pages import SCAN_KEYS, ending_pages, first_ends, label_pages, page_records, up_to_end
from repolake.operators.zones import append_history, history_runs, read_history
from repolake.plans.scanlog import page_outcomes
from repolake.plans.sql_parts import BACKFILL_CTE_SQL, CURATED_COLUMNS_SQL, SCAN_RECORDS_CTE_SQL
from repolake.schemas import (
    CURATED_SCHEMA, PAGE_SCHEMA, RAW_SCHEMA, REQUEST_ATTEMPT_SCHEMA, SNAPSHOT_SCHEMA,
)
from repolake.sources.tables import read_api_pages, read_scan_runs
from repolake.streaming.sinks import UpsertLog, batch_path, read_or_empty, run_to_end


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` as a stream of its files.

    The table may be one file or a folder of part files (``name.parquet``), or several of
    either (``name*.parquet``); whatever arrives later under those names is read too.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _lake(spark, lake, label):
    return lake or Lake.fresh(spark, label)


INGESTED_SCHEMA = T.StructType(RAW_SCHEMA.fields + [PAGE_SCHEMA[c] for c in SCAN_KEYS])


def stream_ingest_pages(spark: SparkSession, data_dir: str, lake: Lake | None = None,
                        files_per_trigger: int | None = None,
                        processing_time: str | None = None) -> DataFrame:
    """Raw records of every landed run, kept by the scanner's paging rules, as pages arrive.

    Each micro-batch stores the records of its pages once, notes which of them end their scan,
    and quarantines pages that failed or whose body is not a valid array. Where a scan ends is
    settled when the records are read, so a late page is included and a late failed page
    truncates its scan, and no batch reads what earlier ones stored.
    """
    lake = _lake(spark, lake, "stream-pages")
    quarantine = lake.path("quarantine", "pages")
    records, ending = lake.path("stream", "page_records"), lake.path("stream", "ending_pages")

    def each(batch: DataFrame, batch_id: int) -> None:
        (label_pages(batch).where(F.col("verdict").isin("failed", "bad_json"))
              .write.mode("overwrite").parquet(batch_path(quarantine, batch_id)))
        page_records(batch, [*SCAN_KEYS, "page"]).write.mode("overwrite").parquet(batch_path(records, batch_id))
        ending_pages(batch).write.mode("overwrite").parquet(batch_path(ending, batch_id))

    run_to_end(stream_table(spark, data_dir, "api_pages", PAGE_SCHEMA, files_per_trigger),
               each, lake.path("checkpoints", "stream_page_records"),
               processing_time=processing_time)
    page = [PAGE_SCHEMA["page"]]
    ends = first_ends(read_or_empty(spark, T.StructType([PAGE_SCHEMA[c] for c in SCAN_KEYS] + page), ending))
    stored = read_or_empty(spark, T.StructType(INGESTED_SCHEMA.fields + page), records)
    return up_to_end(stored, bounded_lookup(ends)).select(*INGESTED_SCHEMA.names)


def stream_curate_runs(spark: SparkSession, data_dir: str, lake: Lake | None = None,
                       files_per_trigger: int | None = None,
                        processing_time: str | None = None) -> DataFrame:
    """The lake's curated history, kept current while stored records stream in.

    Each micro-batch types its records and stores them once, in a folder of its own that a replay
    rewrites. Runs that gained records are then curated as a whole and take the place of their
    batch in the history in one step, because late rows change the language counts of their run. That
    happens once all available records are stored, or after every micro-batch of a stream that
    keeps running. A restart finds the runs by comparing row counts, so it adds no row twice.
    """
    lake = _lake(spark, lake, "stream-curate")
    rows = lake.path("stream", "curated")
    schema = T.StructType(CURATED_SCHEMA.fields[:len(STANDARD_FIELDS)] + [T.StructField("run_id", T.LongType())])

    def each(batch: DataFrame, batch_id: int) -> None:
        standardize(batch, keep=["run_id"]).write.mode("overwrite").parquet(batch_path(rows, batch_id))
        if processing_time:
            settle()

    def settle() -> None:
        settle_runs(read_or_empty(spark, schema, rows), read_scan_runs(spark, data_dir), lake)

    run_to_end(stream_table(spark, data_dir, "repo_snapshots", SNAPSHOT_SCHEMA, files_per_trigger),
               each, lake.path("checkpoints", "stream_curate_runs"),
               processing_time=processing_time)
    if not processing_time:
        settle()
    return read_history(spark, lake.history)


def settle_runs(typed: DataFrame, scan_runs: DataFrame, lake: Lake) -> None:
    """Bring the history in line with the typed records of its runs: a run whose records or date
    changed since its batch was written gets a new batch in place of the old one."""
    dates = bounded_lookup(scan_runs.select("run_id", F.col("run_date").alias("processed_at")))
    wanted = typed.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows")).join(dates, "run_id", "left")
    changed = materialize(
        wanted.join(history_runs(typed.sparkSession, lake.history), ["run_id", "rows"], "left")
              .where("held IS NULL OR NOT processed_at <=> held_at").select("run_id"))
    if changed.isEmpty():
        return
    batches = finish_runs(keep_values(typed, "run_id", changed), scan_runs, keep_run_id=True)
    append_history(batches, lake.history, mode="replace_runs")


LANGUAGE_COUNT_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("language", T.StringType()),
    T.StructField("n_rows", T.LongType())])


def stream_language_counts(spark: SparkSession, data_dir: str, lake: Lake | None = None,
                           files_per_trigger: int | None = None,
                        processing_time: str | None = None) -> DataFrame:
    """Running per-run language counts, a streaming aggregation in update mode."""
    lake = _lake(spark, lake, "stream-languages")
    sink = UpsertLog(lake.path("stream", "language_counts"), ["run_id", "language"],
                     LANGUAGE_COUNT_SCHEMA)
    counts = (stream_table(spark, data_dir, "repo_snapshots", SNAPSHOT_SCHEMA, files_per_trigger)
              .where(F.col("language").isNotNull())
              .groupBy("run_id", "language").agg(F.count(F.lit(1)).alias("n_rows")))
    run_to_end(counts, sink.write, lake.path("checkpoints", "stream_language_counts"), "update",
               processing_time=processing_time)
    return sink.read(spark)


def stream_first_seen(spark: SparkSession, data_dir: str, lake: Lake | None = None,
                      files_per_trigger: int | None = None,
                        processing_time: str | None = None) -> DataFrame:
    """First fetch and number of copies of each repository in each run, deduplicated as rows arrive."""
    lake = _lake(spark, lake, "stream-first-seen")
    schema = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("id", T.LongType()),
                           T.StructField("first_fetched_at", T.TimestampType()),
                           T.StructField("copies", T.LongType())])
    sink = UpsertLog(lake.path("stream", "first_seen"), ["run_id", "id"], schema)
    firsts = (stream_table(spark, data_dir, "repo_snapshots", SNAPSHOT_SCHEMA, files_per_trigger)
              .groupBy("run_id", "id").agg(F.min("fetched_at").alias("first_fetched_at"),
                                           F.count(F.lit(1)).alias("copies")))
    run_to_end(firsts, sink.write, lake.path("checkpoints", "stream_first_seen"), "update",
               processing_time=processing_time)
    return sink.read(spark)


def stream_fetch_windows(spark: SparkSession, data_dir: str, lake: Lake | None = None,
                         files_per_trigger: int | None = None, window: str = "10 minutes",
                         lateness: str | None = None, processing_time: str | None = None) -> DataFrame:
    """Records fetched per organization in event-time windows aligned to UTC.

    With no ``lateness`` bound every late record still updates its window; a bound
    (a watermark) lets Spark drop the state of closed windows instead.
    """
    lake = _lake(spark, lake, "stream-windows")
    schema = T.StructType([T.StructField("org_login", T.StringType()),
                           T.StructField("window_start", T.TimestampType()),
                           T.StructField("records", T.LongType())])
    sink = UpsertLog(lake.path("stream", "fetch_windows"), ["org_login", "window_start"], schema)
    rows = stream_table(spark, data_dir, "repo_snapshots", SNAPSHOT_SCHEMA, files_per_trigger)
    if lateness:
        rows = rows.withWatermark("fetched_at", lateness)
    counts = (rows.groupBy("org_login", F.window("fetched_at", window).alias("w"))
                  .agg(F.count(F.lit(1)).alias("records"))
                  .select("org_login", F.col("w.start").alias("window_start"), "records"))
    run_to_end(counts, sink.write, lake.path("checkpoints", "stream_fetch_windows"), "update",
               processing_time=processing_time)
    return sink.read(spark)


PAGE_KEYS = [*SCAN_KEYS, "page"]
TRY_FIELDS = ["attempt_id", "attempt", "http_status", "requested_at", "error"]
PAGE_TRIES_SCHEMA = T.StructType([REQUEST_ATTEMPT_SCHEMA[c] for c in PAGE_KEYS] + [
    T.StructField("tries", T.ArrayType(T.StructType([REQUEST_ATTEMPT_SCHEMA[c] for c in TRY_FIELDS])))])


def _stream_tries(spark: SparkSession, data_dir: str, lake: Lake, job: str, files_per_trigger: int | None,
                  processing_time: str | None) -> DataFrame:
    """Tries of every requested page so far, from the request log stream.

    A page has only a few tries, so they are the state of a streaming aggregation: each batch
    updates the pages it has log lines for, and identical lines count once.
    """
    sink = UpsertLog(lake.path("stream", f"{job}_tries"), PAGE_KEYS, PAGE_TRIES_SCHEMA)
    pages = (stream_table(spark, data_dir, "request_attempts", REQUEST_ATTEMPT_SCHEMA, files_per_trigger)
             .groupBy(*PAGE_KEYS).agg(F.collect_set(F.struct(*TRY_FIELDS)).alias("tries")))
    run_to_end(pages, sink.write, lake.path("checkpoints", f"stream_{job}_tries"), "update",
               processing_time=processing_time)
    return sink.read(spark).select(*PAGE_KEYS, F.inline("tries")).dropDuplicates(["attempt_id"])


def _exhausted(tries: DataFrame) -> DataFrame:
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200)
    per_page = tries.groupBy("run_id", "org_login", "page").agg(
        F.count(F.when(failed, 1)).alias("_failed"),
        F.count(F.when(F.col("http_status") == 200, 1)).alias("_ok"),
        F.max_by(F.struct("requested_at", "error"), F.when(failed, F.col("attempt"))).alias("_last"))
    return (per_page.where((F.col("_failed") >= 5) & (F.col("_ok") == 0))
                    .select("run_id", "org_login", "page",
                            F.col("_last.requested_at").alias("alerted_at"),
                            F.col("_last.error").alias("last_error")))


def stream_exhausted_pages(spark: SparkSession, data_dir: str, lake: Lake | None = None,
                           files_per_trigger: int | None = None,
                        processing_time: str | None = None) -> DataFrame:
    """Alerts for pages whose tries were all used up, from the request log stream."""
    lake = _lake(spark, lake, "stream-exhausted")
    return _exhausted(_stream_tries(spark, data_dir, lake, "exhausted", files_per_trigger, processing_time))


def _progress(tries: DataFrame) -> DataFrame:
    pages = page_outcomes(tries)
    return pages.groupBy("run_id", "org_login").agg(
        F.count(F.when(F.col("successes") > 0, 1)).alias("pages_ok"),
        F.max("page").cast("int").alias("last_page"), F.max("exhausted").alias("failed"))


def stream_scan_progress(spark: SparkSession, data_dir: str, lake: Lake | None = None,
                         files_per_trigger: int | None = None,
                        processing_time: str | None = None) -> DataFrame:
    """Live state of each organization's scan from the request log: pages done, last page,
    and ``failed`` (a page ran out of tries), ``done`` (a short page landed, or the run
    landed no pages here) or ``open``. Landed pages are looked up when the result is read, so
    one that lands after the log lines of its scan still counts."""
    lake = _lake(spark, lake, "stream-progress")
    scans = _progress(_stream_tries(spark, data_dir, lake, "progress", files_per_trigger, processing_time))
    pages = read_api_pages(spark, data_dir)
    finished = (pages.where((F.col("status") == "ok") & (F.col("n_records") < 100))
                     .select("run_id", "org_login").distinct().withColumn("_done", F.lit(True)))
    landed_runs = pages.select("run_id").distinct().withColumn("_landed", F.lit(True))
    state = (F.when(F.col("failed"), "failed")
              .when(F.col("_done").isNotNull() | F.col("_landed").isNull(), "done").otherwise("open"))
    return (scans.join(finished, ["run_id", "org_login"], "left").join(landed_runs, "run_id", "left")
                .select("run_id", "org_login", "pages_ok", "last_page", state.alias("state")))


# DuckDB reference SQL of the streaming jobs' final results (see repolake.plans.sql_parts).
STREAM_INGEST_PAGES_SQL = f"""
WITH {SCAN_RECORDS_CTE_SQL}
SELECT * FROM scan_records"""

STREAM_CURATE_RUNS_SQL = f"""
WITH {BACKFILL_CTE_SQL}
SELECT {CURATED_COLUMNS_SQL} FROM backfill"""

STREAM_LANGUAGE_COUNTS_SQL = """
SELECT run_id, language, count(*) AS n_rows
FROM repo_snapshots WHERE language IS NOT NULL GROUP BY run_id, language"""

STREAM_FIRST_SEEN_SQL = """
SELECT run_id, id, min(fetched_at) AS first_fetched_at, count(*) AS copies
FROM repo_snapshots GROUP BY run_id, id"""

STREAM_FETCH_WINDOWS_SQL = """
SELECT org_login, time_bucket(INTERVAL 10 MINUTE, timezone('UTC', fetched_at)) AS window_start,
       count(*) AS records
FROM repo_snapshots GROUP BY ALL"""

STREAM_EXHAUSTED_PAGES_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM request_attempts),
p AS (
    SELECT run_id, org_login, page,
           count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed,
           count(*) FILTER (WHERE http_status = 200) AS ok,
           arg_max(requested_at, attempt) FILTER (WHERE http_status IS NULL OR http_status <> 200)
               AS alerted_at,
           arg_max(error, attempt) FILTER (WHERE http_status IS NULL OR http_status <> 200)
               AS last_error
    FROM a GROUP BY run_id, org_login, page
)
SELECT run_id, org_login, page, alerted_at, last_error FROM p WHERE failed >= 5 AND ok = 0"""

STREAM_SCAN_PROGRESS_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM request_attempts),
p AS (
    SELECT run_id, org_login, page,
           count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed,
           count(*) FILTER (WHERE http_status = 200) AS ok
    FROM a GROUP BY run_id, org_login, page
),
s AS (
    SELECT run_id, org_login, count(*) FILTER (WHERE ok > 0) AS pages_ok,
           CAST(max(page) AS INTEGER) AS last_page,
           bool_or(failed >= 5 AND ok = 0) AS any_failed
    FROM p GROUP BY run_id, org_login
)
SELECT run_id, org_login, pages_ok, last_page,
       CASE WHEN any_failed THEN 'failed'
            WHEN EXISTS (SELECT 1 FROM api_pages x WHERE x.run_id = s.run_id
                           AND x.org_login = s.org_login AND x.status = 'ok' AND x.n_records < 100)
              OR s.run_id NOT IN (SELECT run_id FROM api_pages) THEN 'done'
            ELSE 'open' END AS state
FROM s"""
