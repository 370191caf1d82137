"""Typing and enrichment rules of curation, on small batches built here."""

import datetime as dt

from pyspark.sql import functions as F

from repolake.functions.columns import owner_organization, utc_timestamp
from repolake.operators.curate import curate, with_language_count
from repolake.schemas import CURATED_FIELDS, RAW_SCHEMA

UTC = dt.timezone.utc


def _raw(spark, rows):
    """Raw records; unspecified fields are NULL."""
    names = RAW_SCHEMA.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_owner_and_language_count_edge_rows(spark):
    rows = [
        {"id": 1, "full_name": "acme/a", "language": "Go"},
        {"id": 1, "full_name": "acme/a", "language": "Go"},
        {"id": 2, "full_name": "Cedar/b/c", "language": "Go"},
        {"id": 3, "full_name": "solo", "language": "go"},
        {"id": 4, "full_name": "/x", "language": ""},
        {"id": 5, "full_name": "", "language": None},
        {"id": 6, "full_name": None, "language": None},
    ]
    out = curate(_raw(spark, rows), "2024-01-01")
    assert out.columns == CURATED_FIELDS
    got = sorted((r.id, r.organization, r.language_count) for r in out.collect())
    assert got == [(1, "ACME", 3), (1, "ACME", 3), (2, "CEDAR", 3), (3, "SOLO", 1),
                   (4, "", 1), (5, "", 0), (6, None, 0)]
    assert {r.processed_at for r in out.collect()} == {dt.date(2024, 1, 1)}


def test_language_count_strategies_agree(spark):
    langs = ["Python", "Python", "python", None, "", "Java", None, "Python", "C#", ""]
    df = spark.createDataFrame([(i, langs[i % len(langs)], i % 3) for i in range(200)],
                               "id bigint, language string, run_id bigint")
    for keys in ([], ["run_id"]):
        a = with_language_count(df, keys, "aggregate").select("id", "language_count")
        w = with_language_count(df, keys, "window").select("id", "language_count")
        assert sorted(a.collect()) == sorted(w.collect())


def test_integer_casts_truncate_and_reject_overflow(spark):
    df = spark.createDataFrame([(2147483648.0, 3e9), (float("nan"), 12.7), (-1.0, None)],
                               "size double, open_issues_count double")
    from repolake.functions.columns import int32
    got = [tuple(r) for r in df.select(int32("size"), int32("open_issues_count")).collect()]
    assert got == [(None, None), (None, 12), (-1, None)]


def test_timestamp_text_forms(spark):
    texts = ["2020-01-02T03:04:05Z", "2020-01-01T23:30:00-03:00", "2020-01-02", "2014-03-16 10:04:17",
             " 2020-13-45T99:00:00Z", "unknown", "", "2020", "2020-01-02T03:04Z", None,
             "2020-01-02T03:04:05.250+05:30"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(F.unix_micros(utc_timestamp("s"))).collect()]

    def micros(*a, **k):
        return int(dt.datetime(*a, tzinfo=UTC, **k).timestamp() * 1_000_000)

    assert got == [micros(2020, 1, 2, 3, 4, 5), micros(2020, 1, 2, 2, 30), micros(2020, 1, 2),
                   micros(2014, 3, 16, 10, 4, 17), None, None, None, None, micros(2020, 1, 2, 3, 4),
                   None, micros(2020, 1, 1, 21, 34, 5, microsecond=250000)]


def test_timestamps_do_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame([("2014-03-16 10:04:17",), ("2020-01-02",), ("2020-01-02T03:04:05Z",)], "s string")
    before = df.select(F.unix_micros(utc_timestamp("s"))).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        after = df.select(F.unix_micros(utc_timestamp("s"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_boolean_text_and_owner_nulls(spark):
    df = spark.createDataFrame([("yes", None), ("maybe", "x/y")], "flag string, full_name string")
    got = df.select(F.col("flag").try_cast("boolean"), owner_organization("full_name")).collect()
    assert [tuple(r) for r in got] == [(True, None), (None, "X")]


def test_curation_keeps_every_row_and_runs_no_python(spark, sf0001):
    from repolake.plans.history import backfill
    from repolake.sources.tables import read_repo_snapshots
    out = backfill(spark, sf0001)
    assert out.count() == read_repo_snapshots(spark, sf0001).count()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
