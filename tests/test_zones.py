"""History, analytics and table zones across runs, on batches built here."""

import glob
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from repolake.lake import Lake
from repolake.operators.curate import curate
from repolake.operators.zones import (
    append_analytics, append_history, compact, publish_view, read_analytics, read_history,
    read_raw_snapshot, replace_table, write_raw_snapshot,
)
from repolake.schemas import RAW_SCHEMA, SCAN_RUN_SCHEMA, SNAPSHOT_SCHEMA


def _raw(spark, ids, language="Go"):
    names = RAW_SCHEMA.fieldNames()
    rows = []
    for i in ids:
        r = {"id": i, "full_name": f"acme/r{i}", "name": f"r{i}", "language": language}
        rows.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _lake(spark):
    return Lake(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


@pytest.mark.parametrize("mode, expected", [
    ("append", [(3, 3, 3), (4, 7, 10), (4, 11, 21), (4, 11, 21)]),
    ("replace_dates", [(3, 3, 3), (4, 7, 7), (4, 7, 7), (4, 7, 7)]),
])
def test_multi_run_scenario(spark, mode, expected):
    """Four runs: 3 records, 4, the same 4 again on the same date, then an empty fetch."""
    lake = _lake(spark)
    runs = [("2024-01-01", [1, 2, 3]), ("2024-01-02", [1, 2, 3, 4]),
            ("2024-01-02", [1, 2, 3, 4]), ("2024-01-03", [])]
    got = []
    for run_date, ids in runs:
        wrote = write_raw_snapshot(_raw(spark, ids), lake.raw)
        if wrote:
            batch = curate(read_raw_snapshot(spark, lake.raw), run_date)
            append_history(batch, lake.history, mode=mode)
            history = read_history(spark, lake.history)
            if mode == "append":
                number = append_analytics(history, lake.analytics)
                publish_view(spark, lake.analytics, "repos_scenario", number)
            else:
                replace_table(spark, history, "repos_scenario", lake.tables)
        got.append((read_raw_snapshot(spark, lake.raw).count(), read_history(spark, lake.history).count(),
                    spark.table("repos_scenario").count()))
    assert got == expected


def test_language_count_is_per_batch(spark):
    lake = _lake(spark)
    append_history(curate(_raw(spark, [1, 2, 3]), "2024-01-01"), lake.history)
    append_history(curate(_raw(spark, [4]), "2024-01-02"), lake.history)
    counts = {r.processed_at.isoformat(): r.language_count
              for r in read_history(spark, lake.history).collect()}
    assert counts == {"2024-01-01": 3, "2024-01-02": 1}


def test_failed_publish_keeps_the_old_table(spark):
    lake = _lake(spark)
    append_history(curate(_raw(spark, [1, 2]), "2024-01-01"), lake.history)
    replace_table(spark, read_history(spark, lake.history), "repos_keep", lake.tables)
    broken = read_history(spark, lake.history).withColumn(
        "name", F.when(F.col("id") > 0, F.raise_error(F.lit("made-up failure for the test"))))
    with pytest.raises(Exception):
        replace_table(spark, broken, "repos_keep", lake.tables)
    assert spark.table("repos_keep").count() == 2


def test_compaction_keeps_rows_and_limits_files(spark, sf0001):
    from repolake.plans.history import backfill
    lake = _lake(spark)
    append_history(backfill(spark, sf0001), lake.history)
    before = read_history(spark, lake.history)
    for n in (1, 2):
        target = lake.path("compacted", str(n))
        compact(before, target, files_per_date=n)
        after = read_history(spark, target)
        assert Counter(map(tuple, after.collect())) == Counter(map(tuple, before.collect()))
        for folder in glob.glob(os.path.join(target, "processed_at=*")):
            assert len(glob.glob(os.path.join(folder, "*.parquet"))) <= n


def test_date_range_reads_only_its_partitions(spark, sf0001):
    from repolake.plans.history import backfill
    lake = _lake(spark)
    append_history(backfill(spark, sf0001), lake.history)
    df = read_history(spark, lake.history, "2024-03-08", "2024-03-14")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(processed_at" in plan
    assert {r.processed_at.isoformat() for r in df.select("processed_at").distinct().collect()} <= {
        f"2024-03-{d:02d}" for d in range(8, 15)}


def test_empty_batch_keeps_raw_snapshot(spark):
    lake = _lake(spark)
    assert write_raw_snapshot(_raw(spark, [1, 2]), lake.raw)
    assert not write_raw_snapshot(_raw(spark, []), lake.raw)
    assert read_raw_snapshot(spark, lake.raw).count() == 2


def test_replace_dates_history_is_idempotent(spark, sf0001):
    from repolake.plans.history import HISTORY_REPLACE_DATES_SQL, history_replace_dates
    from tests.compare import assert_same_bag
    lake = _lake(spark)
    history_replace_dates(spark, sf0001, lake=lake)
    again = history_replace_dates(spark, sf0001, lake=lake)
    assert_same_bag(again, sf0001, HISTORY_REPLACE_DATES_SQL)


def test_union_of_batches_keeps_repeats_and_rejects_missing_columns(spark):
    a = curate(_raw(spark, [1, 2]), "2024-01-01")
    b = curate(_raw(spark, [2, 3]), "2024-01-02")
    from repolake.operators.zones import union_batches
    assert sorted(r.id for r in union_batches(a, b).collect()) == [1, 2, 2, 3]
    with pytest.raises(Exception):
        union_batches(a, b.drop("language_count")).collect()


def test_published_view_is_a_snapshot(spark):
    from repolake.operators.zones import publish_view
    lake = _lake(spark)
    first = curate(_raw(spark, [1, 2, 3]), "2024-01-01")
    n1 = append_analytics(first, lake.analytics)
    assert publish_view(spark, lake.analytics, "repos_snap", n1).count() == 3
    broken = first.withColumn("name", F.raise_error(F.lit("made-up failure for the test")))
    with pytest.raises(Exception):
        append_analytics(broken, lake.analytics)
    assert spark.table("repos_snap").count() == 3
    n2 = append_analytics(curate(_raw(spark, [4]), "2024-01-02"), lake.analytics)
    assert spark.table("repos_snap").count() == 3
    assert publish_view(spark, lake.analytics, "repos_snap", n2).count() == 4
    assert read_analytics(spark, lake.analytics).count() == 4


def _files_on_disk(history_dir):
    """Brute force: walk the date folders and read each Parquet footer."""
    import pyarrow.parquet as pq
    out = {}
    for folder in sorted(glob.glob(os.path.join(history_dir, "processed_at=*"))):
        date = folder.rsplit("=", 1)[1]
        files = glob.glob(os.path.join(folder, "**", "*.parquet"), recursive=True)
        out[date] = (len(files), sum(pq.ParquetFile(f).metadata.num_rows for f in files),
                     sum(os.path.getsize(f) for f in files))
    return out


def test_partition_files_match_the_files_on_disk(spark, sf0001):
    from repolake.plans.history import backfill, history_partition_files
    lake = _lake(spark)
    append_history(backfill(spark, sf0001).repartition(3), lake.history)
    append_history(backfill(spark, sf0001).repartition(2), lake.history)
    got = {str(r.processed_at): r for r in history_partition_files(spark, sf0001, lake=lake).collect()}
    disk = _files_on_disk(lake.history)
    assert set(got) == set(disk)
    for date, (files, rows, size) in disk.items():
        r = got[date]
        assert (r.files, r.rows, r.bytes) == (files, rows, size)
        assert r.target_files == 1
        assert r.needs_compaction == (files > 1)
    small = {str(r.processed_at): r.target_files
             for r in history_partition_files(spark, sf0001, target_file_bytes=1000, lake=lake).collect()}
    assert small == {d: -(-size // 1000) for d, (_, _, size) in disk.items()}
    compacted = Lake(lake.path("after"))
    compact(read_history(spark, lake.history), compacted.history, 1)
    after = history_partition_files(spark, sf0001, lake=compacted).collect()
    assert all(r.files == 1 and not r.needs_compaction for r in after)
    assert sum(r.rows for r in after) == sum(rows for _, rows, _ in disk.values())


def test_publish_versions_and_rollback(spark):
    from repolake.operators.zones import analytics_versions
    from repolake.plans.publish import rollback_publish
    lake = _lake(spark)
    assert analytics_versions(spark, lake.analytics).count() == 0
    n1 = append_analytics(curate(_raw(spark, [1, 2, 3]), "2024-01-01"), lake.analytics)
    broken = curate(_raw(spark, [9]), "2024-01-02").withColumn(
        "name", F.raise_error(F.lit("made-up failure for the test")))
    with pytest.raises(Exception):
        append_analytics(broken, lake.analytics)
    both = curate(_raw(spark, [1, 2, 3]), "2024-01-01").unionByName(curate(_raw(spark, [4, 5]), "2024-01-03"))
    n3 = append_analytics(both, lake.analytics)
    assert (n1, n3) == (1, 3)
    got = [(r.publish, r.committed, r.rows, r.dates, str(r.first_date), str(r.last_date), r.table_rows)
           for r in analytics_versions(spark, lake.analytics).orderBy("publish").collect()]
    assert got == [(1, True, 3, 1, "2024-01-01", "2024-01-01", 3),
                   (2, False, 0, 0, "None", "None", None),
                   (3, True, 5, 2, "2024-01-01", "2024-01-03", 8)]
    assert publish_view(spark, lake.analytics, "repos_versions", n3).count() == 8
    assert rollback_publish(spark, lake, 1, "repos_versions").count() == 3
    assert spark.table("repos_versions").count() == 3
    with pytest.raises(RuntimeError):
        rollback_publish(spark, lake, 2, "repos_versions")
    assert spark.table("repos_versions").count() == 3


def test_compaction_to_size_splits_large_dates_and_keeps_rows(spark, sf0001):
    from repolake.operators.zones import compact_to_size
    from repolake.plans.history import backfill
    lake = _lake(spark)
    for parts in (4, 3, 5):
        append_history(backfill(spark, sf0001).repartition(parts), lake.history)
    before = _files_on_disk(lake.history)
    rows_before = Counter(map(tuple, read_history(spark, lake.history).collect()))
    target_bytes = max(size for _, _, size in before.values()) // 3
    out = lake.path("sized")
    compact_to_size(spark, lake.history, out, target_bytes)
    assert Counter(map(tuple, read_history(spark, out).collect())) == rows_before
    after = _files_on_disk(out)
    assert set(after) == set(before)
    for date, (files, rows, _) in after.items():
        slots = max(1, -(-before[date][2] // target_bytes))
        assert 1 <= files <= slots
        assert rows == before[date][1]
    assert max(files for files, _, _ in after.values()) > 1
    whole = lake.path("whole")
    compact_to_size(spark, lake.history, whole)
    assert all(files == 1 for files, _, _ in _files_on_disk(whole).values())


def test_replayed_dataset_holds_each_batch_once_per_later_publish(spark, sf0001):
    from repolake.plans.history import analytics_replay, backfill
    from tests.compare import duck
    lake = _lake(spark)
    analytics_replay(spark, sf0001, lake=lake)
    got = {str(r.processed_at): r[1] for r in
           read_analytics(spark, lake.analytics).groupBy("processed_at").count().collect()}
    expected = dict(duck(sf0001).execute("""
        WITH per_run AS (SELECT run_id, count(*) AS n FROM repo_snapshots GROUP BY run_id),
        copies AS (SELECT run_id, n, row_number() OVER (ORDER BY run_id DESC) AS k FROM per_run)
        SELECT CAST(r.run_date AS VARCHAR), sum(n * k) FROM copies JOIN scan_runs r USING (run_id)
        GROUP BY r.run_date""").fetchall())
    assert got == {d: int(n) for d, n in expected.items()}
    assert set(map(tuple, read_analytics(spark, lake.analytics).distinct().collect())) == \
        set(map(tuple, backfill(spark, sf0001).distinct().collect()))


@pytest.mark.parametrize("mounted", [True, False])
def test_replay_copies_the_files_of_each_batch(spark, monkeypatch, mounted):
    """Three runs, two of them on one date. Their rows are encoded once, unless tasks can't open the
    lake's files; the dataset is the same either way."""
    from repolake.operators import zones
    from repolake.plans.history import analytics_replay
    if not mounted:
        monkeypatch.setattr(zones, "mounted_path", lambda *_: None)
    lake, tables = _lake(spark), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    runs = {1: ("2024-01-01", [1, 2]), 2: ("2024-01-02", [1, 2, 3]), 3: ("2024-01-02", [1, 4])}
    stored = [_raw(spark, ids).withColumn("run_id", F.lit(run)) for run, (_, ids) in runs.items()]
    dated = spark.createDataFrame([(run, date) for run, (date, _) in runs.items()], "run_id long, run_date string")
    for name, rows, schema in (("repo_snapshots", stored[0].union(stored[1]).union(stored[2]).coalesce(1), SNAPSHOT_SCHEMA),
                               ("scan_runs", dated, SCAN_RUN_SCHEMA)):
        (rows.select([(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
             .write.parquet(f"{tables}/{name}.parquet"))

    summary = analytics_replay(spark, tables, lake=lake, table="repos_replayed")
    assert sorted(map(tuple, summary.collect())) == [(1, 2, 3, 6), (2, 3, 2, 6), (3, 2, 1, 2)]
    expected = Counter({("2024-01-01", 1): 3, ("2024-01-01", 2): 3, ("2024-01-02", 1): 3, ("2024-01-02", 2): 2,
                        ("2024-01-02", 3): 2, ("2024-01-02", 4): 1})
    for rows in (read_analytics(spark, lake.analytics), spark.table("repos_replayed")):
        assert Counter((str(r.processed_at), r.id) for r in rows.collect()) == expected

    def contents(root):
        files = glob.glob(f"{root}/*=*/**/*.parquet", recursive=True)
        return Counter(open(f, "rb").read() for f in files)
    batches, copies = contents(lake.history), contents(lake.analytics)
    assert len(batches) == 3
    if mounted:
        assert set(copies) == set(batches) and sorted(copies.values()) == [1, 2, 3]


def test_compaction_to_size_of_an_empty_history_is_empty(spark):
    from repolake.operators.zones import compact_to_size
    lake = _lake(spark)
    append_history(curate(_raw(spark, []), "2024-01-01"), lake.history)
    compact_to_size(spark, lake.history, lake.path("sized"))
    assert read_history(spark, lake.path("sized")).count() == 0
