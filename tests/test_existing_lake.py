"""Jobs on a lake that already holds data, and on tables stored as folders of part files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repolake.functions.columns import utc_timestamp
from repolake.lake import Lake
from repolake.operators.zones import append_history, publish_view
from repolake.plans import changes, history, publish, quality
from repolake.schemas import CURATED_SCHEMA
from repolake.sources.tables import read_repo_snapshots, read_scan_runs
from repolake.streaming import jobs
from tests.compare import assert_same_bag

TABLES = ["scan_runs", "api_pages", "request_attempts", "repo_snapshots"]


@pytest.fixture
def folders(spark, sf0001, tmp_path):
    """The tables as folders of several part files."""
    for name in TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job, sql", [
    (jobs.stream_curate_runs, history.BACKFILL_HISTORY_SQL), (jobs.stream_ingest_pages, jobs.STREAM_INGEST_PAGES_SQL),
    (jobs.stream_language_counts, history.LANGUAGE_FREQUENCY_SQL), (jobs.stream_first_seen, jobs.STREAM_FIRST_SEEN_SQL),
    (jobs.stream_fetch_windows, jobs.STREAM_FETCH_WINDOWS_SQL),
    (jobs.stream_exhausted_pages, jobs.STREAM_EXHAUSTED_PAGES_SQL),
    (jobs.stream_scan_progress, jobs.STREAM_SCAN_PROGRESS_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_streams_read_folders(spark, sf0001, folders, job, sql):
    assert_same_bag(job(spark, folders), sf0001, sql)


def test_late_part_files_and_late_run_dates(spark, sf0001, folders, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    rows = spark.read.parquet(f"{sf0001}/repo_snapshots.parquet")
    runs = spark.read.parquet(f"{sf0001}/scan_runs.parquet")
    early = str(tmp_path / "early")
    runs.where("run_id != 2024030101").write.parquet(f"{early}/scan_runs.parquet")
    rows.where("id % 2 = 0").write.parquet(f"{early}/repo_snapshots.parquet")
    first = jobs.stream_curate_runs(spark, early, lake)
    assert first.where("processed_at IS NULL").count() > 0
    rows.where("id % 2 != 0").write.mode("append").parquet(f"{early}/repo_snapshots.parquet")
    runs.where("run_id = 2024030101").write.mode("append").parquet(f"{early}/scan_runs.parquet")
    assert_same_bag(jobs.stream_curate_runs(spark, early, lake), sf0001, history.BACKFILL_HISTORY_SQL)


def test_a_stored_history_is_used_not_repeated(spark, sf0001, tmp_path):
    lake = Lake(str(tmp_path))
    n = history.backfill_history(spark, sf0001, lake).count()
    week = history.history_range(spark, sf0001, lake=lake).count()
    assert week == history.history_range(spark, sf0001, lake=lake).count() == history.history_range(spark, sf0001).count()
    assert publish.publish_history(spark, sf0001, lake, "repos_twice").count() == n
    assert publish.publish_history(spark, sf0001, lake, "repos_twice").count() == 2 * n
    assert history.compact_history(spark, sf0001, lake=lake).count() == n
    assert history.compact_history(spark, sf0001, target_file_bytes=1000, lake=lake).inputFiles().__len__() == \
        spark.read.parquet(lake.history).select("processed_at").distinct().count()
    assert publish.full_run(spark, sf0001, lake=lake, table="repos_twice").count() > n
    assert history.backfill(spark, sf0001).count() == n


def test_catching_up_twice_adds_nothing(spark, sf0001, tmp_path):
    lake = Lake(str(tmp_path))
    before = history.backfill_history(spark, sf0001, lake).count()
    added = publish.catch_up_runs(spark, sf0001, lake, "repos_caught_up").count()
    assert added > 0 and spark.read.parquet(lake.history).count() == before + added
    rows = spark.table("repos_caught_up").count()
    assert publish.catch_up_runs(spark, sf0001, lake, "repos_caught_up").count() == 0
    assert spark.read.parquet(lake.history).count() == before + added
    assert spark.table("repos_caught_up").count() == rows


def test_runs_of_one_date_return_their_own_rows(spark, sf0001, tmp_path):
    lake, snapshots = Lake(str(tmp_path)), read_repo_snapshots(spark, sf0001)
    dates = read_scan_runs(spark, sf0001).join(snapshots.select("run_id").distinct(), "run_id")
    pair = dates.groupBy("run_date").agg(F.sort_array(F.collect_list("run_id")).alias("r")).where("size(r) > 1").first().r
    for run in pair:
        assert history.curate_batch(spark, sf0001, run, lake).count() == snapshots.where(F.col("run_id") == run).count()


def test_a_failed_or_empty_publish_keeps_what_can_be_read(spark, tmp_path):
    lake = Lake(str(tmp_path))
    none = spark.createDataFrame([], CURATED_SCHEMA)
    none.write.parquet(f"{lake.history}/processed_at=2024-01-01")
    assert publish.publish(spark, lake, "repos_empty").count() == 0
    with pytest.raises(RuntimeError):
        publish_view(spark, lake.analytics, "repos_empty", 7)
    assert spark.table("repos_empty").columns == CURATED_SCHEMA.fieldNames()


def test_current_table_is_upserted(spark, sf0001, tmp_path):
    lake, part = Lake(str(tmp_path / "lake")), str(tmp_path / "part")
    rows = spark.read.parquet(f"{sf0001}/repo_snapshots.parquet")
    rows.where("run_id <= 2024031501").write.parquet(f"{part}/repo_snapshots.parquet")
    first = changes.repo_current_merge(spark, part, lake).collect()
    assert sorted(changes.repo_current_merge(spark, part, lake).collect(), key=str) == sorted(first, key=str)
    rows.where("run_id > 2024031501").write.mode("append").parquet(f"{part}/repo_snapshots.parquet")
    assert_same_bag(changes.repo_current_merge(spark, part, lake), sf0001, changes.REPO_CURRENT_MERGE_SQL)
    assert_same_bag(changes.repo_current_merge(spark, part, lake), sf0001, changes.REPO_CURRENT_MERGE_SQL)


def test_late_records_of_older_runs_are_merged(spark, sf0001, tmp_path):
    lake, part = Lake(str(tmp_path / "lake")), str(tmp_path / "part")
    rows = spark.read.parquet(f"{sf0001}/repo_snapshots.parquet")
    late = (F.col("run_id") == 2024030501) | ((F.col("run_id") == 2024031001) & (F.col("id") % 2 == 0))
    rows.where(~late).write.parquet(f"{part}/repo_snapshots.parquet")
    changes.repo_current_merge(spark, part, lake)
    rows.where(late).write.mode("append").parquet(f"{part}/repo_snapshots.parquet")
    for _ in range(2):
        assert_same_bag(changes.repo_current_merge(spark, part, lake), sf0001, changes.REPO_CURRENT_MERGE_SQL)


def test_only_good_rows_reach_the_checked_history(spark, sf0001, tmp_path):
    good, bad = quality.split_raw_rows(read_repo_snapshots(spark, sf0001))
    checked = quality.curate_checked_rows(spark, sf0001)
    assert checked.count() == good.count() and bad.count() > 0
    assert checked.where("organization IS NULL").count() == 0
    good.write.parquet(f"{tmp_path}/repo_snapshots.parquet")
    assert quality.validate_raw_rows(spark, str(tmp_path)).count() == 0


BODIES = [('[{"id": 1, "id": 2, "archived": true, "name": "a"}, {"id": 3}]', [2, 3]), ("[]", []),
          ('[{"id": 1}, 5, null, {"id": "7"}]', [1, None, None, 7]), ('[{"id": 1}] trailing', None), ('[{"id": 1}]]', None),
          ('[{"id": 1}]} x', None), ('[{"id": 1}],[2]', None), ("[{'id': 1}]", None), ('[{"id": 1, "name": "a\nb"}]', None),
          ('[{"id": 1}', None), ('{"id": 1}', None), ("", None), (None, None), (' [ {"id": 4} ] ', [4])]


def test_timestamps_are_not_trimmed(spark):
    texts = ["2024-03-01T10:00:00Z", " 2024-03-01T10:00:00Z", "2024-03-01T10:00:00Z ", "2024-03-01\n", "2024-03-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(utc_timestamp("t"))
    assert [r[0] is not None for r in df.collect()] == [True, False, False, False, True]
