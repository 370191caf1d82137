"""The scanner's request log: retries, exhausted pages, latency and per-run health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from repolake.operators.lookup import bounded_lookup
from repolake.sources.tables import (
    read_api_pages, read_repo_snapshots, read_request_attempts, read_scan_runs,
)

# Tries per page before the scanner gives up on an organization.
MAX_TRIES = 5


def attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged tries with repeated log lines (same attempt_id) counted once."""
    return read_request_attempts(spark, data_dir).dropDuplicates(["attempt_id"])


def _failed() -> F.Column:
    return F.col("http_status").isNull() | (F.col("http_status") != 200)


def page_outcomes(tries: DataFrame) -> DataFrame:
    """Per (run, organization, page): tries, failures, timeouts, backoff and exhaustion."""
    backoff = F.when(_failed() & (F.col("attempt") < MAX_TRIES), F.pow(F.lit(2), F.col("attempt")))
    per_page = tries.groupBy("run_id", "org_login", "page").agg(
        F.count(F.lit(1)).alias("tries"),
        F.count(F.when(_failed(), 1)).alias("failed_tries"),
        F.count(F.when(F.col("http_status").isNull(), 1)).alias("timeouts"),
        F.count(F.when(F.col("http_status") == 200, 1)).alias("successes"),
        F.coalesce(F.sum(backoff), F.lit(0)).cast("bigint").alias("backoff_s"),
    )
    return per_page.withColumn(
        "exhausted", (F.col("failed_tries") >= MAX_TRIES) & (F.col("successes") == 0))


def request_retry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and organization: pages, tries, failures, timeouts, exhausted pages,
    the first exhausted page and the seconds spent backing off (2, 4, 8, 16 s waits)."""
    pages = page_outcomes(attempts(spark, data_dir))
    return pages.groupBy("run_id", "org_login").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("tries").cast("bigint").alias("tries"),
        F.sum("failed_tries").cast("bigint").alias("failed_tries"),
        F.sum("timeouts").cast("bigint").alias("timeouts"),
        F.count(F.when(F.col("exhausted"), 1)).alias("exhausted_pages"),
        F.min(F.when(F.col("exhausted"), F.col("page"))).cast("int").alias("stop_page"),
        F.sum("backoff_s").cast("bigint").alias("backoff_s"),
    )


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per scan run: duration, organizations tried, failed tries, records stored."""
    runs = read_scan_runs(spark, data_dir)
    tries = attempts(spark, data_dir)
    per_run_tries = tries.groupBy("run_id").agg(
        F.countDistinct("org_login").alias("orgs"),
        F.count(F.when(_failed(), 1)).alias("failed_tries"))
    stored = read_repo_snapshots(spark, data_dir).groupBy("run_id").agg(F.count(F.lit(1)).alias("_stored"))
    landed = (read_api_pages(spark, data_dir).where(F.col("status") == "ok")
              .groupBy("run_id").agg(F.sum("n_records").alias("_landed")))
    duration = F.floor((F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000))
    out = (runs.join(bounded_lookup(per_run_tries), "run_id", "left")
               .join(bounded_lookup(stored), "run_id", "left")
               .join(bounded_lookup(landed), "run_id", "left"))
    return out.select(
        "run_id", "run_date", "status", duration.cast("bigint").alias("duration_s"),
        F.coalesce("orgs", F.lit(0)).cast("bigint").alias("orgs"),
        F.coalesce("failed_tries", F.lit(0)).cast("bigint").alias("failed_tries"),
        (F.coalesce("_stored", F.lit(0)) + F.coalesce("_landed", F.lit(0))).cast("bigint").alias("records"),
    )


def approx_request_latency(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per organization: tries, and approximate median and 95th-percentile latency in ms.

    ``percentile_approx`` keeps a bounded summary per group (rank error at most
    tries / ``accuracy``), so a hot organization costs no more memory than a small one.
    """
    return attempts(spark, data_dir).groupBy("org_login").agg(
        F.count(F.lit(1)).alias("tries"),
        F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy).alias("_p"),
    ).select("org_login", "tries", F.col("_p")[0].cast("int").alias("p50_ms"),
             F.col("_p")[1].cast("int").alias("p95_ms"))


def scan_latency_by_page(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per page number: how many organizations reached it, its tries and failures, and
    the latency of its requests (mean, mean of successful tries, approximate median and
    95th percentile, maximum), to show whether deep pages of large organizations slow down.

    Every organization requests page 1, so that group holds a large share of all tries;
    it is still one partial aggregate per task and a bounded quantile summary per group.
    """
    ok = F.col("http_status") == 200
    return attempts(spark, data_dir).groupBy("page").agg(
        F.countDistinct("run_id", "org_login").alias("scans"),
        F.count(F.lit(1)).alias("tries"),
        F.count(F.when(_failed(), 1)).alias("failed_tries"),
        F.avg("elapsed_ms").alias("avg_ms"),
        F.avg(F.when(ok, F.col("elapsed_ms"))).alias("ok_avg_ms"),
        F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy).alias("_p"),
        F.max("elapsed_ms").alias("max_ms"),
    ).select("page", "scans", "tries", "failed_tries", "avg_ms", "ok_avg_ms",
             F.col("_p")[0].cast("int").alias("p50_ms"), F.col("_p")[1].cast("int").alias("p95_ms"),
             "max_ms")


def scan_budget_by_org(spark: SparkSession, data_dir: str, recent_scans: int = 5) -> DataFrame:
    """Per organization: the requests, backoff seconds and wall time to budget for its
    next scan, from its ``recent_scans`` most recent scans in the request log.

    The next scan is planned for the most pages any recent scan requested (scans that
    stopped early request fewer). With ``p`` the share of failed tries, a page costs
    ``1 + p + ... + p**4`` tries and ``2p + 4p**2 + 8p**3 + 16p**4`` seconds of backoff
    (a page is tried at most five times, waiting ``2**k`` s after the k-th failed try);
    the wall time adds the mean latency of a try.

    The log is first reduced to one row per (run, organization) -- partial aggregates
    before the shuffle, so the hot organization is never one task's input -- and the
    recency window ranks those few rows per organization.
    """
    per_scan = attempts(spark, data_dir).groupBy("run_id", "org_login").agg(
        F.max("page").alias("pages"),
        F.count(F.lit(1)).alias("tries"),
        F.count(F.when(_failed(), 1)).alias("failed_tries"),
        F.sum("elapsed_ms").alias("ms"),
        F.count("elapsed_ms").alias("timed_tries"),
    )
    newest_first = Window.partitionBy("org_login").orderBy(F.col("run_id").desc())
    recent = per_scan.withColumn("_n", F.row_number().over(newest_first)).where(F.col("_n") <= recent_scans)
    per_org = recent.groupBy("org_login").agg(
        F.count(F.lit(1)).alias("scans"),
        F.max("pages").cast("int").alias("pages"),
        F.avg("pages").alias("avg_pages"),
        F.sum("tries").cast("bigint").alias("tries"),
        F.sum("failed_tries").cast("bigint").alias("failed_tries"),
        (F.sum("ms") / F.sum("timed_tries")).alias("avg_ms"),
    )
    p = F.col("failed_tries") / F.col("tries")
    tries_per_page = sum((p ** k for k in range(1, MAX_TRIES)), F.lit(1.0))
    backoff_per_page = sum((F.lit(2.0 ** k) * p ** k for k in range(1, MAX_TRIES)), F.lit(0.0))
    out = per_org.select(
        "org_login", "scans", "pages", "avg_pages", "tries", "failed_tries",
        p.alias("fail_rate"), "avg_ms",
        (F.col("pages") * tries_per_page).alias("expected_requests"),
        (F.col("pages") * backoff_per_page).alias("expected_backoff_s"),
    )
    return out.withColumn(
        "expected_seconds",
        F.col("expected_requests") * F.coalesce(F.col("avg_ms"), F.lit(0.0)) / 1000.0
        + F.col("expected_backoff_s"))


def rate_limit_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scan run: how close it came to the API's rate limit -- tries, tries that
    reported the remaining allowance, the lowest allowance with the organization and
    time it was seen, the allowance at the run's last reporting try, and the 403
    (forbidden, as sent when the limit is hit) responses.

    Ties on the lowest allowance or the last time are broken by the smaller attempt_id,
    so the result is repeatable. The aggregates are partial per task before the shuffle
    by run, so a run holding most of the log is never one task's input.
    """
    known = F.col("rate_remaining").isNotNull()
    low = F.struct("rate_remaining", "requested_at", "attempt_id", "org_login")
    last = F.struct("requested_at", (-F.col("attempt_id")).alias("_tie"), "rate_remaining")
    per_run = attempts(spark, data_dir).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("tries"),
        F.count("rate_remaining").alias("reported"),
        F.min(F.when(known, low)).alias("_low"),
        F.max(F.when(known, last)).alias("_last"),
        F.count(F.when(F.col("http_status") == 403, 1)).alias("forbidden"),
    )
    return per_run.select(
        "run_id", "tries", "reported",
        F.col("_low.rate_remaining").alias("min_remaining"),
        F.col("_low.requested_at").alias("min_at"),
        F.col("_low.org_login").alias("min_org"),
        F.col("_last.rate_remaining").alias("last_remaining"),
        "forbidden",
    )


# DuckDB reference SQL of the request-log queries.
REQUEST_RETRY_STATS_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM request_attempts),
p AS (
    SELECT run_id, org_login, page, count(*) AS tries,
           count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed_tries,
           count(*) FILTER (WHERE http_status IS NULL) AS timeouts,
           count(*) FILTER (WHERE http_status = 200) AS successes,
           coalesce(sum(CASE WHEN (http_status IS NULL OR http_status <> 200) AND attempt < 5
                             THEN pow(2, attempt) END), 0) AS backoff_s
    FROM a GROUP BY run_id, org_login, page
)
SELECT run_id, org_login, count(*) AS pages, sum(tries)::BIGINT AS tries,
       sum(failed_tries)::BIGINT AS failed_tries, sum(timeouts)::BIGINT AS timeouts,
       count(*) FILTER (WHERE failed_tries >= 5 AND successes = 0) AS exhausted_pages,
       CAST(min(page) FILTER (WHERE failed_tries >= 5 AND successes = 0) AS INTEGER) AS stop_page,
       sum(backoff_s)::BIGINT AS backoff_s
FROM p GROUP BY run_id, org_login"""

RUN_HEALTH_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM request_attempts),
t AS (SELECT run_id, count(DISTINCT org_login) AS orgs,
             count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed_tries
      FROM a GROUP BY run_id),
s AS (SELECT run_id, count(*) AS n FROM repo_snapshots GROUP BY run_id),
l AS (SELECT run_id, sum(n_records) AS n FROM api_pages WHERE status = 'ok' GROUP BY run_id)
SELECT r.run_id, r.run_date, r.status,
       CAST(floor((epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1000000) AS BIGINT) AS duration_s,
       coalesce(t.orgs, 0) AS orgs, coalesce(t.failed_tries, 0) AS failed_tries,
       CAST(coalesce(s.n, 0) + coalesce(l.n, 0) AS BIGINT) AS records
FROM scan_runs r LEFT JOIN t USING (run_id) LEFT JOIN s USING (run_id) LEFT JOIN l USING (run_id)"""

SCAN_BUDGET_BY_ORG_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM request_attempts),
s AS (
    SELECT run_id, org_login, max(page) AS pages, count(*) AS tries,
           count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed_tries,
           sum(elapsed_ms) AS ms, count(elapsed_ms) AS timed_tries
    FROM a GROUP BY run_id, org_login
),
r AS (SELECT *, row_number() OVER (PARTITION BY org_login ORDER BY run_id DESC) AS n FROM s),
o AS (
    SELECT org_login, count(*) AS scans, CAST(max(pages) AS INTEGER) AS pages,
           avg(pages) AS avg_pages, sum(tries)::BIGINT AS tries,
           sum(failed_tries)::BIGINT AS failed_tries,
           sum(ms)::DOUBLE / sum(timed_tries) AS avg_ms,
           sum(failed_tries)::DOUBLE / sum(tries) AS p
    FROM r WHERE n <= 5 GROUP BY org_login
)
SELECT org_login, scans, pages, avg_pages, tries, failed_tries, p AS fail_rate, avg_ms,
       pages * (1 + p + p^2 + p^3 + p^4) AS expected_requests,
       pages * (2*p + 4*p^2 + 8*p^3 + 16*p^4) AS expected_backoff_s,
       pages * (1 + p + p^2 + p^3 + p^4) * coalesce(avg_ms, 0) / 1000
           + pages * (2*p + 4*p^2 + 8*p^3 + 16*p^4) AS expected_seconds
FROM o"""

RATE_LIMIT_BY_RUN_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM request_attempts),
lo AS (
    SELECT run_id, rate_remaining, requested_at, org_login,
           row_number() OVER (PARTITION BY run_id ORDER BY rate_remaining, requested_at, attempt_id) AS n
    FROM a WHERE rate_remaining IS NOT NULL
),
la AS (
    SELECT run_id, rate_remaining,
           row_number() OVER (PARTITION BY run_id ORDER BY requested_at DESC, attempt_id) AS n
    FROM a WHERE rate_remaining IS NOT NULL
),
t AS (
    SELECT run_id, count(*) AS tries, count(rate_remaining) AS reported,
           count(*) FILTER (WHERE http_status = 403) AS forbidden
    FROM a GROUP BY run_id
)
SELECT t.run_id, t.tries, t.reported, lo.rate_remaining AS min_remaining, lo.requested_at AS min_at,
       lo.org_login AS min_org, la.rate_remaining AS last_remaining, t.forbidden
FROM t LEFT JOIN lo ON lo.run_id = t.run_id AND lo.n = 1
       LEFT JOIN la ON la.run_id = t.run_id AND la.n = 1"""
