"""Scan budget per organization, on a request log the test builds."""

import datetime as dt
import itertools
import os
import tempfile

import pytest

from repolake.plans import scanlog
from repolake.schemas import REQUEST_ATTEMPT_SCHEMA


def _log(spark, rows):
    """Write a made-up request log (one row per try) as the request_attempts table."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0 = dt.datetime(2024, 3, 1)
    full = [(i, run, org, page, attempt, t0, status, None if status == 200 else "error", ms, None)
            for i, (run, org, page, attempt, status, ms) in enumerate(rows)]
    full.append(full[-1])  # a log line written twice, same attempt_id
    spark.createDataFrame(full, REQUEST_ATTEMPT_SCHEMA).write.parquet(
        os.path.join(folder, "request_attempts.parquet"))
    return folder


def _by_enumeration(p):
    """Expected tries and backoff seconds of one page, summed over every outcome of
    its up to five tries (each fails with probability p; wait 2**k s after the k-th)."""
    tries = backoff = 0.0
    for outcome in itertools.product([True, False], repeat=5):
        prob, n, wait = 1.0, 0, 0
        for failed in outcome:
            prob *= p if failed else 1 - p
        for k, failed in enumerate(outcome, start=1):
            n += 1
            if not failed:
                break
            if k < 5:
                wait += 2 ** k
        tries += prob * n
        backoff += prob * wait
    return tries, backoff


def test_budget_uses_recent_scans_and_the_retry_rule(spark):
    rows = []
    # Organization "a": an old scan of 9 pages (outside the last 5), then 5 scans.
    rows += [(1, "a", page, 1, 200, 100) for page in range(1, 10)]
    for run in range(2, 7):
        rows += [(run, "a", 1, 1, 200, 100), (run, "a", 2, 1, 200, 300)]
    rows += [(6, "a", 3, 1, 200, 200)]
    rows += [(5, "a", 3, 1, 503, 50), (5, "a", 3, 2, None, 10_000), (5, "a", 3, 3, 200, 150)]
    # Organization "b": one scan whose only page is exhausted.
    rows += [(6, "b", 1, k, 500, 20) for k in range(1, 6)]
    out = {r.org_login: r for r in scanlog.scan_budget_by_org(spark, _log(spark, rows)).collect()}
    assert set(out) == {"a", "b"}

    a = out["a"]
    assert (a.scans, a.pages, a.tries, a.failed_tries) == (5, 3, 14, 2)
    assert a.avg_pages == pytest.approx((2 + 2 + 2 + 3 + 3) / 5)
    assert a.avg_ms == pytest.approx((5 * 400 + 200 + 50 + 10_000 + 150) / 14)
    p = 2 / 14
    tries, backoff = _by_enumeration(p)
    assert a.fail_rate == pytest.approx(p)
    assert a.expected_requests == pytest.approx(3 * tries)
    assert a.expected_backoff_s == pytest.approx(3 * backoff)
    assert a.expected_seconds == pytest.approx(3 * tries * a.avg_ms / 1000 + 3 * backoff)

    b = out["b"]
    assert (b.scans, b.pages, b.tries, b.fail_rate) == (1, 1, 5, 1.0)
    assert b.expected_requests == pytest.approx(5)
    assert b.expected_backoff_s == pytest.approx(2 + 4 + 8 + 16)


@pytest.mark.parametrize("p", [0.0, 0.05, 0.3, 0.9])
def test_closed_form_matches_enumeration(spark, p):
    fails = round(p * 20)
    rows = [(1, "a", 1, k, 500 if k <= fails else 200, 10) for k in range(1, 21)]
    rows.append((1, "a", 1, 21, 200, 10))
    fails_share = fails / 21
    r = scanlog.scan_budget_by_org(spark, _log(spark, rows)).collect()[0]
    tries, backoff = _by_enumeration(fails_share)
    assert r.expected_requests == pytest.approx(tries)
    assert r.expected_backoff_s == pytest.approx(backoff)
