"""Mending a damaged history, and moving an old one here."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from repolake.lake import Lake
from repolake.operators import zones
from repolake.operators.zones import append_history, history_files, history_parts, read_history
from repolake.plans import history, publish, recovery
from tests.compare import assert_same_bag


def rows(df):
    return Counter(map(tuple, df.collect()))


def files(spark, lake):
    return {r.file_path for r in history_files(spark, lake.history).collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_damaged_dates_are_mended(spark, sf0001, tmp_path, monkeypatch, folder):
    data, lake = sf0001.replace("sf0.001", folder), Lake(str(tmp_path))
    good = history.backfill(spark, data, keep_run_id=True).cache()
    dates = [r[0] for r in good.select("processed_at").distinct().orderBy("processed_at").collect() if r[0]]
    on = lambda date: F.col("processed_at").eqNullSafe(F.lit(date))
    append_history(good.where(~on(dates[0]) & ~(on(dates[1]) & (F.col("id") % 2 == 0))), lake.history)
    append_history(good.where(on(dates[2])), lake.history)
    stray = good.where(on(dates[3])).limit(5).withColumn("processed_at", F.lit("1999-01-01").cast("date")).cache()
    append_history(stray, lake.history)
    landed = good.where(on(dates[0])).limit(7).drop("run_id").cache()
    append_history(landed, lake.history, run_id=1)  # a run that the snapshots lack
    before, sound = rows(read_history(spark, lake.history)), files(spark, lake)
    with monkeypatch.context() as patch:  # the repair dies once its files are written
        patch.setattr(zones, "commit", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            recovery.repair_history(spark, data, lake)
    assert rows(read_history(spark, lake.history)) == before
    found = {r.processed_at: r for r in recovery.repair_history(spark, data, lake).collect()}
    assert found[dates[0]].stored_rows == 0 and found[dates[0]].missing_rows == found[dates[0]].expected_rows
    assert found[dates[2]].surplus_rows == found[dates[2]].expected_rows and len(found) == 4
    assert all(r.stored_rows + r.missing_rows - r.surplus_rows == r.expected_rows for r in found.values())
    assert rows(read_history(spark, lake.history)) == rows(good.drop("run_id")) + rows(landed)
    kept = files(spark, lake)
    untouched = {f for f in sound if not any(f"processed_at={d}" in f for d in [*dates[:3], "1999-01-01"])}
    assert untouched and untouched <= kept
    assert recovery.repair_history(spark, data, lake).count() == 0 and files(spark, lake) == kept


def old_file(spark, data, path):
    low = F.shiftright(F.shiftleft("id", 32), 32)
    history.backfill(spark, data).withColumn("id", low).coalesce(1).write.parquet(path)
    return path


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_old_history_is_moved_once(spark, sf0001, tmp_path, folder):
    data, lake = sf0001.replace("sf0.001", folder), Lake(str(tmp_path / "lake"))
    old = old_file(spark, data, str(tmp_path / "old"))
    for _ in range(2):
        assert_same_bag(recovery.import_old_history(spark, data, old, lake), data, recovery.IMPORT_OLD_HISTORY_SQL)
        assert len({p.version for p in history_parts(spark, lake.history)}) == 1
    snapshots = {r.run_id for r in spark.read.parquet(f"{data}/repo_snapshots.parquet").select("run_id").distinct().collect()}
    assert not snapshots & set(publish.pending_runs(spark, data, lake))


def test_ids_that_share_their_low_bits(spark):
    high = 1 << 32
    # Made-up repositories: 5 has one owner, 6 is told apart by name, 7 is not, 8 has no snapshot.
    known = [(5 + high, "a/x", "x"), (6, "a/x", "x"), (6 + high, "a/y", "y"), (6 + high, None, None),
             (7, "a/x", "x"), (7 + high, "a/x", "x"), (2 ** 31, "b/z", "z"), (None, "a/x", "x")]
    snapshots = spark.createDataFrame(known, "id long, full_name string, name string")
    old = [(5, "Q", "q"), (6, "A", "x"), (6, "A", "y"), (6, None, None), (6, "A", "z"), (7, "A", "x"), (8, "A", "x"),
           (-2 ** 31, "B", "z"), (None, "A", "x"), (5, "Q", "q")]
    found = spark.createDataFrame([(*r, *[None] * 13) for r in old], zones.CURATED_SCHEMA)
    got = recovery.restore_ids(found, snapshots).select("id", "organization", "name")
    whole = [5 + high, 6, 6 + high, 6 + high, None, None, None, 2 ** 31, None, 5 + high]
    assert rows(got) == Counter((i, *r[1:]) for i, r in zip(whole, old))
