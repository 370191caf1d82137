"""Approximate and sampled queries stay within their stated error bounds."""

import math
from collections import Counter

import pytest

from repolake.plans import scanlog, sketches
from tests.compare import duck, duck_rows, spark_rows


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_repos_within_five_percent(spark, data_dir):
    got = {r.org_login: r.approx_repos for r in sketches.approx_distinct_repos_by_org(spark, data_dir).collect()}
    exact = dict(duck(data_dir).execute(sketches.EXACT_DISTINCT_REPOS_BY_ORG_SQL).fetchall())
    assert got.keys() == exact.keys()
    for org, n in exact.items():
        assert abs(got[org] - n) <= 0.05 * n


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_star_quantiles_rank_error(spark, data_dir):
    from repolake.plans.sql_parts import OBSERVATIONS_CTE_SQL
    con = duck(data_dir)
    rows = con.execute(f"""WITH {OBSERVATIONS_CTE_SQL}
        SELECT language, list(stargazers_count) FROM obs
        WHERE run_id = (SELECT max(run_id) FROM repo_snapshots)
          AND language IS NOT NULL AND stargazers_count IS NOT NULL GROUP BY language""").fetchall()
    values = dict(rows)
    out = sketches.approx_star_quantiles(spark, data_dir).collect()
    assert {r.language for r in out} == set(values)
    for r in out:
        assert r.n == len(values[r.language])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values[r.language], v, q)


def test_request_latency_rank_error(spark, data_dir):
    con = duck(data_dir)
    rows = con.execute("""SELECT org_login, list(elapsed_ms) FROM
        (SELECT DISTINCT ON (attempt_id) * FROM request_attempts) GROUP BY org_login""").fetchall()
    values = dict(rows)
    for r in scanlog.approx_request_latency(spark, data_dir).collect():
        assert r.tries == len(values[r.org_login])
        assert _rank_ok(values[r.org_login], r.p50_ms, 0.5)
        assert _rank_ok(values[r.org_login], r.p95_ms, 0.95)


def test_top_languages_thresholds(spark, data_dir):
    con = duck(data_dir)
    n = con.execute("SELECT count(*) FROM repo_snapshots").fetchall()[0][0]
    exact = dict(con.execute("""SELECT language, count(*) FROM repo_snapshots
                                WHERE language IS NOT NULL GROUP BY language""").fetchall())
    got = {r.language: r.approx_rows for r in sketches.approx_top_languages(spark, data_dir).collect()}
    for lang, c in exact.items():
        if c >= 0.01 * n:
            assert lang in got
        if c < 0.009 * n:
            assert lang not in got
    for lang, c in got.items():
        assert abs(c - exact[lang]) <= 0.001 * n


def test_sample_is_a_sub_bag_with_per_org_rates(spark, data_dir):
    f = 0.01
    sample = sketches.sample_by_org(spark, data_dir, fraction=f)
    rows = Counter(spark_rows(sample))
    all_rows = Counter(duck_rows(duck(data_dir), "SELECT * FROM repo_snapshots"))
    assert all(all_rows[k] >= c for k, c in rows.items())
    per_org_in = Counter(r[15] for r in all_rows.elements())
    per_org_out = Counter(k[15] for k in rows.elements())
    for org, n in per_org_in.items():
        assert abs(per_org_out.get(org, 0) - n * f) <= 3 * math.sqrt(n * f * (1 - f)) + 1
    assert sum(rows.values()) > 0


def test_latency_by_page_against_brute_force(spark, data_dir):
    rows = duck(data_dir).execute("""SELECT page, run_id, org_login, http_status, elapsed_ms FROM
        (SELECT DISTINCT ON (attempt_id) * FROM request_attempts)""").fetchall()
    by_page = {}
    for page, run_id, org, status, ms in rows:
        by_page.setdefault(page, []).append((run_id, org, status, ms))
    out = scanlog.scan_latency_by_page(spark, data_dir).collect()
    assert {r.page for r in out} == set(by_page)
    for r in out:
        tries = by_page[r.page]
        assert r.scans == len({(run_id, org) for run_id, org, _, _ in tries})
        assert r.tries == len(tries)
        assert r.failed_tries == sum(1 for _, _, s, _ in tries if s != 200)
        ms = [m for _, _, _, m in tries]
        assert r.avg_ms == pytest.approx(sum(ms) / len(ms))
        ok = [m for _, _, s, m in tries if s == 200]
        assert r.ok_avg_ms == (pytest.approx(sum(ok) / len(ok)) if ok else None)
        assert r.max_ms == max(ms)
        assert _rank_ok(ms, r.p50_ms, 0.5)
        assert _rank_ok(ms, r.p95_ms, 0.95)
