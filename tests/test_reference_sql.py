"""Each job's result equals its DuckDB reference SQL, on regular and on odd data."""

import pytest

from repolake.plans import (
    catalog, history, ingest, publish,
)
from repolake.streaming import jobs as streams
from tests.compare import assert_same_bag

CASES = {
    "ingest_pages": (ingest.ingest_pages, ingest.INGEST_PAGES_SQL),
    "ingest_resume": (ingest.ingest_resume, ingest.INGEST_RESUME_SQL),
    "validate_pages": (ingest.validate_pages, ingest.VALIDATE_PAGES_SQL),
    "org_fetch_counts": (ingest.org_fetch_counts, ingest.ORG_FETCH_COUNTS_SQL),
    "curate_batch": (history.curate_batch, history.CURATE_BATCH_SQL),
    "backfill_history": (history.backfill_history, history.BACKFILL_HISTORY_SQL),
    "history_replace_dates": (history.history_replace_dates, history.HISTORY_REPLACE_DATES_SQL),
    "compact_history": (history.compact_history, history.BACKFILL_HISTORY_SQL),
    "history_range": (history.history_range, history.HISTORY_RANGE_SQL),
    "history_preview": (history.history_preview, history.HISTORY_PREVIEW_SQL),
    "history_counts_by_date": (history.history_counts_by_date, history.HISTORY_COUNTS_BY_DATE_SQL),
    "language_frequency": (history.language_frequency, history.LANGUAGE_FREQUENCY_SQL),
    "analytics_replay": (history.analytics_replay, history.ANALYTICS_REPLAY_SQL),
    "publish_history": (publish.publish_history, publish.PUBLISH_HISTORY_SQL),
    "full_run": (publish.full_run, publish.FULL_RUN_SQL),
    "catch_up_runs": (publish.catch_up_runs, publish.CATCH_UP_RUNS_SQL),
    "publish_versions": (publish.publish_versions, publish.PUBLISH_VERSIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_bag(job(spark, data_dir), data_dir, sql)
