"""Rate-limit headroom per run, on a request log the test builds."""

import datetime as dt
import os
import tempfile

from repolake.plans import scanlog
from repolake.schemas import REQUEST_ATTEMPT_SCHEMA


def test_lowest_and_last_allowance_with_ties_and_gaps(spark):
    t = [dt.datetime(2024, 3, 1, 2, m) for m in range(6)]
    # Made-up log lines: (attempt_id, run, org, page, attempt, time, status, error, ms, remaining).
    rows = [
        (1, 10, "a", 1, 1, t[0], 200, None, 100, 4990),
        (2, 10, "b", 1, 1, t[1], 200, None, 100, 4980),
        (3, 10, "c", 1, 1, t[1], 200, None, 100, 4980),   # same low at the same time: id 2 wins
        (4, 10, "c", 2, 1, t[3], 403, "error", 100, 4985),
        (5, 10, "c", 2, 2, t[3], 200, None, 100, 4986),   # same last time: id 4 wins
        (6, 10, "c", 3, 1, t[5], None, "timeout", 10_000, None),  # later, but reports nothing
        (7, 11, "a", 1, 1, t[2], 200, None, 100, None),   # a run that never reports
    ]
    rows.append(rows[3])  # a log line written twice, same attempt_id
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, REQUEST_ATTEMPT_SCHEMA).write.parquet(
        os.path.join(folder, "request_attempts.parquet"))
    out = {r.run_id: r for r in scanlog.rate_limit_by_run(spark, folder).collect()}
    r = out[10]
    assert (r.tries, r.reported, r.min_remaining, r.min_org, r.last_remaining, r.forbidden) == \
        (6, 5, 4980, "b", 4985, 1)
    assert r.min_at == t[1]
    r = out[11]
    assert (r.tries, r.reported, r.min_remaining, r.min_at, r.last_remaining, r.forbidden) == \
        (1, 0, None, None, None, 0)
