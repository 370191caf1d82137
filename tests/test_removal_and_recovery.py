"""Jobs that remove records, mirror the listing, or are killed half-way."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from repolake.lake import Lake
from repolake.operators import zones
from repolake.operators.zones import history_files, history_parts, read_analytics, read_history
from repolake.plans import history, mirror, publish, removal
from repolake.streaming import jobs
from tests.compare import assert_same_bag


def rows(df):
    return Counter(map(tuple, df.collect()))


class Killed(Exception):
    """Stands for a killed job."""


@pytest.fixture(scope="module")
def undisturbed(spark, sf0001, tmp_path_factory):
    lake = Lake(str(tmp_path_factory.mktemp("lake")))
    added = publish.catch_up_runs(spark, sf0001, lake, "repos_undisturbed")
    return rows(added), rows(publish.published_rows(spark, lake, "repos_undisturbed"))


@pytest.mark.parametrize("step", ["append_history", "before history", "append_analytics", "before dataset", "publish_view"])
def test_a_killed_daily_run_adds_and_publishes_each_run_once(spark, sf0001, tmp_path, monkeypatch, undisturbed, step):
    lake, table = Lake(str(tmp_path)), "repos_" + step.replace(" ", "_")
    history.ensure_history(spark, sf0001, lake)
    publish.finish_publish(spark, lake, table)
    with monkeypatch.context() as patch:
        if step.startswith("before"):  # files are written, but the log does not name them yet
            def killed(*args):
                raise Killed
            patch.setattr(zones, "commit", killed) if step == "before history" else patch.setattr(
                publish, "append_analytics", lambda h, path, version: h.write.partitionBy("processed_at").parquet(f"{path}/publish=2") or killed())
        else:
            done = getattr(publish, step)

            def complete_then_die(*args, **options):
                done(*args, **options)
                if step != "publish_view" or len(zones.analytics_parts(spark, lake.analytics)) > 1:
                    raise Killed
            patch.setattr(publish, step, complete_then_die)
        with pytest.raises(Killed):
            publish.catch_up_runs(spark, sf0001, lake, table)
    publish.catch_up_runs(spark, sf0001, lake, table)
    added, counts = undisturbed
    assert rows(publish.published_rows(spark, lake, table)) == counts
    assert publish.catch_up_runs(spark, sf0001, lake, table).count() == 0
    assert rows(publish.published_rows(spark, lake, table)) == counts


def test_stream_fills_the_history_once(spark, sf0001, tmp_path):
    lake, part = Lake(str(tmp_path / "lake")), str(tmp_path / "part")
    snapshots = spark.read.parquet(f"{sf0001}/repo_snapshots.parquet")
    spark.read.parquet(f"{sf0001}/scan_runs.parquet").write.parquet(f"{part}/scan_runs.parquet")
    late = (F.col("run_id") == 2024030501) & (F.col("id") % 3 == 0)
    snapshots.where(~late).write.parquet(f"{part}/repo_snapshots.parquet")
    jobs.stream_curate_runs(spark, part, lake, files_per_trigger=1)
    before = {p.name for p in history_parts(spark, lake.history)}
    snapshots.where(late).write.mode("append").parquet(f"{part}/repo_snapshots.parquet")
    for _ in range(2):
        assert_same_bag(jobs.stream_curate_runs(spark, part, lake), sf0001, history.BACKFILL_HISTORY_SQL)
        assert len(before ^ {p.name for p in history_parts(spark, lake.history)}) == 2  # only that run's batch
    assert_same_bag(read_history(spark, lake.history), sf0001, history.BACKFILL_HISTORY_SQL)


@pytest.mark.parametrize("job, sql, listed", [
    (removal.purge_organization, removal.PURGE_ORGANIZATION_SQL, 1000), (removal.purge_organization, removal.PURGE_ORGANIZATION_SQL, 1),
    (removal.thin_history, removal.THIN_HISTORY_SQL, 1000)])
def test_removal_reaches_everything_published(spark, sf0001, tmp_path, monkeypatch, job, sql, listed):
    monkeypatch.setattr(zones, "MAX_REPLACED_FILES", listed)
    lake = Lake(str(tmp_path))
    publish.publish_history(spark, sf0001, lake, "repos_removal")
    publish.publish(spark, lake, "repos_removal")
    for _ in range(2):
        left = job(spark, sf0001, lake=lake, table="repos_removal")
        assert_same_bag(left, sf0001, sql)
        twice = Counter({row: 2 * n for row, n in rows(left).items()})
        assert rows(read_analytics(spark, lake.analytics)) == twice == rows(spark.table("repos_removal"))
        files = {r.file_path for r in history_files(spark, lake.history).collect()}
    assert files == {r.file_path for r in history_files(spark, lake.history).collect()}
    with pytest.raises(RuntimeError):
        publish.rollback_publish(spark, lake, 1, "repos_removal")


def test_removal_writes_only_files_that_hold_such_rows(spark, sf0001, tmp_path):
    lake = Lake(str(tmp_path))
    before = history.backfill_history(spark, sf0001, lake)
    old, few = {r.file_path for r in history_files(spark, lake.history).collect()}, before.select("id").first()[0]
    hit = before.where(F.col("id") == few).select("processed_at").distinct().count()
    mark = lambda r: r.withColumn("gone", F.coalesce(F.col("id") == few, F.lit(False)) & (F.col("processed_at") < "2024-03-08"))
    assert zones.remove_from_history(spark, lake.history, mark)
    assert 0 < len(old - {r.file_path for r in history_files(spark, lake.history).collect()}) < hit
    assert rows(read_history(spark, lake.history)) == rows(mark(before).where("NOT gone").drop("gone"))
    assert not zones.remove_from_history(spark, lake.history, mark)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mirror_equals_its_sql(spark, sf0001, tmp_path, folder):
    data, lake = sf0001.replace("sf0.001", folder), Lake(str(tmp_path))
    for _ in range(2):
        assert_same_bag(mirror.sync_current_table(spark, data, lake=lake), data, mirror.SYNC_CURRENT_TABLE_SQL)


def test_a_truncated_scan_removes_nothing(spark, sf0001, tmp_path):
    for name in ("repo_snapshots", "scan_runs"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    pages = spark.read.parquet(f"{sf0001}/api_pages.parquet")
    newest = pages.agg(F.max("run_id")).first()[0]
    no_end = pages.where(F.col("run_id") == newest).where("n_records = 100 OR page > 1").where("page = 1")
    no_end.write.parquet(f"{tmp_path}/api_pages.parquet")
    ids = {r.id for r in spark.read.parquet(f"{sf0001}/repo_snapshots.parquet").select("id").distinct().collect()}
    assert ids <= {r.id for r in mirror.sync_current_table(spark, str(tmp_path), newest).collect()}
