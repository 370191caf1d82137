"""Physical plans keep to the intended strategy: pushdown, broadcast lookups, map-side limits."""

from repolake.plans import changes, history, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_run_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(reports.org_summary_latest(spark, sf0001))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id," in plan


def test_dedup_and_top_k_limit_groups_before_shuffling(spark, sf0001):
    plan = _plan(reports.top_starred_per_org(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 4 and "Partial" in plan


def test_curation_broadcasts_its_lookups(spark, sf0001):
    plan = _plan(history.backfill(spark, sf0001))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_per_repository_queries_shuffle_once(spark, sf0001):
    plan = _plan(changes.repo_versions(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_value_filter_is_literal_within_bound_and_a_semi_join_beyond(spark):
    from repolake.operators.lookup import keep_values
    df = spark.createDataFrame([(i, i % 7) for i in range(100)], "id bigint, k bigint")
    values = spark.createDataFrame([(1,), (3,), (3,)], "k bigint")
    small = keep_values(df, "k", values)
    large = keep_values(df, "k", values, max_values=1)
    assert sorted(small.collect()) == sorted(large.collect())
    assert {r.k for r in small.collect()} == {1, 3}
    assert "LeftSemi" in _plan(large) and "LeftSemi" not in _plan(small)


def test_file_report_reads_no_data_columns(spark, sf0001):
    plan = _plan(history.history_partition_files(spark, sf0001))
    assert "ReadSchema: struct<>" in plan


def test_latency_by_page_aggregates_before_the_page_shuffle(spark, sf0001):
    from repolake.plans import scanlog
    plan = _plan(scanlog.scan_latency_by_page(spark, sf0001))
    assert "partial_percentile_approx" in plan and "BatchEvalPython" not in plan


def test_scan_budget_reduces_per_scan_and_limits_before_the_org_shuffle(spark, sf0001):
    from repolake.plans import scanlog
    plan = _plan(scanlog.scan_budget_by_org(spark, sf0001))
    assert plan.count("WindowGroupLimit") == 2
    assert "ReadSchema: struct<attempt_id:bigint,run_id:bigint,org_login:string,page:int," \
           "http_status:int,elapsed_ms:int>" in plan
