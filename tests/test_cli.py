"""The command-line entry point finds every job and runs one with parameters."""

import os
import tempfile

from repolake import cli


def test_every_job_is_listed():
    names = set(cli.jobs())
    assert {"backfill_history", "snapshot_diff", "stream_curate_runs", "scan_live_listing",
            "org_summary_latest", "archive_prediction", "dedupe_snapshot"} <= names
    assert "observe" not in names and "curate" not in names


def test_runs_a_job_with_parameters(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "diff")
    assert cli.main(["snapshot_diff", sf0001, "run_a=2024032901", "run_b=2024033001", "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["id", "change", "changed_columns"]
