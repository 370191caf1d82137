"""Streaming jobs resumed from their checkpoint end where one batch run would, without repeats."""

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from repolake.lake import Lake
from repolake.plans import history
from repolake.streaming import jobs
from repolake.streaming.sinks import UpsertLog
from tests.compare import assert_same_bag


def _split(src_dir, table, parts, key):
    """A new folder where ``table`` is split into part files by ``key(row_index, table)``;
    the other tables are copied whole."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("scan_runs", "api_pages", "request_attempts"):
        if name != table:
            shutil.copy(os.path.join(src_dir, f"{name}.parquet"), folder)
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    labels = key(t)
    paths = []
    for p in range(parts):
        part = t.filter(pc.equal(labels, p))
        path = os.path.join(folder, f"{table}_{p}.parquet")
        paths.append((path, part))
    return folder, paths


def _by_position(parts):
    def key(t):
        import pyarrow as pa
        return pa.array([i % parts for i in range(t.num_rows)])
    return key


def _late_first_pages(t):
    """Page 1 of every scan arrives last."""
    return pc.if_else(pc.equal(t["page"], 1), 1, 0)


CASES = [
    ("repo_snapshots", jobs.stream_curate_runs, history.BACKFILL_HISTORY_SQL, _by_position(3), 3),
    ("repo_snapshots", jobs.stream_language_counts, history.LANGUAGE_FREQUENCY_SQL, _by_position(3), 3),
    ("repo_snapshots", jobs.stream_first_seen, jobs.STREAM_FIRST_SEEN_SQL, _by_position(3), 3),
    ("repo_snapshots", jobs.stream_fetch_windows, jobs.STREAM_FETCH_WINDOWS_SQL, _by_position(3), 3),
    ("api_pages", jobs.stream_ingest_pages, jobs.STREAM_INGEST_PAGES_SQL, _late_first_pages, 2),
    ("request_attempts", jobs.stream_exhausted_pages, jobs.STREAM_EXHAUSTED_PAGES_SQL, _by_position(2), 2),
    ("request_attempts", jobs.stream_scan_progress, jobs.STREAM_SCAN_PROGRESS_SQL, _by_position(2), 2),
]


@pytest.mark.parametrize("table, job, sql, key, parts", CASES, ids=[c[1].__name__ for c in CASES])
def test_resume_from_checkpoint(spark, sf0001, table, job, sql, key, parts):
    folder, paths = _split(sf0001, table, parts, key)
    lake = Lake(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for path, part in paths[:-1]:
        pq.write_table(part, path)
    job(spark, folder, lake=lake, files_per_trigger=1)
    path, part = paths[-1]
    pq.write_table(part, path)
    resumed = job(spark, folder, lake=lake, files_per_trigger=1)
    assert_same_bag(resumed, sf0001, sql)
    again = job(spark, folder, lake=lake, files_per_trigger=1)
    assert_same_bag(again, sf0001, sql)


def test_update_log_reads_the_newest_base_and_later_batches(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    log = UpsertLog(root, ["k"], T.StructType.fromDDL("k bigint, v string"), fold_every=2)
    for batch_id, rows in enumerate([[(1, "a"), (None, "b")], [(1, None)], [(2, "c")], [(2, "d"), (3, "e")], [(3, "f")]]):
        for _ in range(2):  # a batch may be replayed
            log.write(spark.createDataFrame(rows, "k bigint, v string"), batch_id)
    current = log.read(spark)
    assert {tuple(r) for r in current.collect()} == {(1, None), (None, "b"), (2, "d"), (3, "f")}
    read = {path.split("/log", 1)[1].split("/")[1] for path in current.inputFiles() if "-base" in path}
    assert read == {"version=3"}


def test_continuous_trigger_keeps_running_and_picks_up_new_files(spark, sf0001):
    folder, paths = _split(sf0001, "repo_snapshots", 2, _by_position(2))
    lake = Lake(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    pq.write_table(paths[0][1], paths[0][0])
    before = {q.id for q in spark.streams.active}
    jobs.stream_language_counts(spark, folder, lake=lake, processing_time="1 second")
    started = [q for q in spark.streams.active if q.id not in before]
    try:
        assert len(started) == 1
        pq.write_table(paths[1][1], paths[1][0])
        started[0].processAllAvailable()
        result = UpsertLog(lake.path("stream", "language_counts"), ["run_id", "language"],
                                jobs.LANGUAGE_COUNT_SCHEMA).read(spark)
        assert_same_bag(result, sf0001, history.LANGUAGE_FREQUENCY_SQL)
    finally:
        for q in started:
            q.stop()
