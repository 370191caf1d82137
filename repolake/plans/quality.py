"""Data-quality checks: rows curation would damage, completeness, repeats, lateness, volume, freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolake.functions.columns import int32, utc_timestamp
from repolake.lake import Lake
from repolake.operators.curate import STANDARD_FIELDS, curate_runs, typed_columns
from repolake.operators.lookup import bounded_lookup
from repolake.operators.snapshots import dedupe, typed_records
from repolake.operators.zones import append_history, read_history
from repolake.plans.sql_parts import OBSERVATIONS_CTE_SQL, TYPED_COLUMNS_SQL, utc_timestamp_sql
from repolake.schemas import CURATED_INT_FIELDS, SNAPSHOT_FIELDS
from repolake.sources.tables import read_api_pages, read_repo_snapshots, read_scan_runs


def raw_row_faults() -> F.Column:
    """Sorted names of raw columns whose non-NULL value curation would turn into NULL."""
    checks = [F.when(F.col("full_name").isNull(), F.lit("full_name"))]
    for c in ("created_at", "updated_at"):
        checks.append(F.when(F.col(c).isNotNull() & utc_timestamp(c).isNull(), F.lit(c)))
    for c in CURATED_INT_FIELDS:
        checks.append(F.when(F.col(c).isNotNull() & int32(c).isNull(), F.lit(c)))
    return F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))


def split_raw_rows(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with ``failed_columns``) of stored raw records."""
    marked = snapshots.withColumn("failed_columns", raw_row_faults())
    bad = marked.where(F.size("failed_columns") > 0)
    good = marked.where(F.size("failed_columns") == 0).drop("failed_columns")
    return good, bad


def validate_raw_rows(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Raw rows whose values curation would lose, written to a quarantine table.

    Returns one row per bad record (repeats kept) with the columns at fault. The
    good rows are :func:`split_raw_rows`' first result, which curation reads as a
    DataFrame; they are not copied.
    """
    lake = lake or Lake.fresh(spark, "raw-checks")
    _, bad = split_raw_rows(read_repo_snapshots(spark, data_dir))
    quarantine = lake.path("quarantine", "raw_rows")
    bad.write.mode("overwrite").partitionBy("run_id").parquet(quarantine)
    schema = T.StructType(bad.schema.fields)
    return (spark.read.schema(schema).parquet(quarantine)
                 .select("id", F.col("run_id").cast("bigint"), "fetched_at", "failed_columns"))


def curate_checked_rows(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """The history built from good rows only, each run as its own batch; the others go to
    quarantine with the columns at fault. Returns the history as stored."""
    lake = lake or Lake.fresh(spark, "checked")
    good, bad = split_raw_rows(read_repo_snapshots(spark, data_dir))
    bad.write.mode("overwrite").partitionBy("run_id").parquet(lake.path("quarantine", "raw_rows"))
    append_history(curate_runs(good, read_scan_runs(spark, data_dir), keep_run_id=True), lake.history)
    return read_history(spark, lake.history)


def completeness_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and curated column, the share of stored records whose typed value is NULL.

    One aggregation computes every column's NULL count per run; the wide result is
    then unpivoted to one row per (run, column).
    """
    typed = typed_records(read_repo_snapshots(spark, data_dir))
    nulls = [F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in STANDARD_FIELDS]
    per_run = typed.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"), *nulls)
    stacked = per_run.select("run_id", "_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in STANDARD_FIELDS
    ])).alias("_c"))
    return stacked.select("run_id", F.col("_c.column_name").alias("column_name"),
                          (F.col("_c.nulls") / F.col("_n")).alias("null_share"))


def dedupe_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored run reduced to one record per repository: the latest fetched.

    Page-shift repeats (same id, later fetch) and exact repeats are dropped; all 17
    stored columns are kept as stored.
    """
    return dedupe(read_repo_snapshots(spark, data_dir))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (run, id) stored more than once: rows, exact copies beyond the first, fetch span.

    Records are hash-partitioned once by (run_id, id); both the count of identical
    rows and the per-(run, id) roll-up then run inside those partitions.
    """
    s = read_repo_snapshots(spark, data_dir).repartition("run_id", "id")
    per_row = s.groupBy(*SNAPSHOT_FIELDS).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy("run_id", "id")
                   .agg(F.sum("_copies").cast("bigint").alias("n_rows"),
                        F.sum(F.col("_copies") - 1).cast("bigint").alias("n_exact"),
                        F.min("fetched_at").alias("first_fetched_at"),
                        F.max("fetched_at").alias("last_fetched_at"))
                   .where(F.col("n_rows") > 1))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records fetched after their run finished, with the delay in whole seconds."""
    runs = bounded_lookup(read_scan_runs(spark, data_dir)
                          .where(F.col("finished_at").isNotNull()).select("run_id", "finished_at"))
    s = read_repo_snapshots(spark, data_dir).select("id", "run_id", "org_login", "fetched_at")
    delay = F.floor((F.unix_micros("fetched_at") - F.unix_micros("finished_at")) / F.lit(1_000_000))
    return (s.join(runs, "run_id")
             .where(F.col("fetched_at") > F.col("finished_at"))
             .select("id", "run_id", "org_login", "fetched_at", delay.cast("bigint").alias("delay_s")))


def volume_change_by_org(spark: SparkSession, data_dir: str, drop_ratio: float = 0.5) -> DataFrame:
    """Per run and requested organization: distinct repositories against its previous run."""
    per_run = (read_repo_snapshots(spark, data_dir)
               .groupBy("run_id", "org_login").agg(F.countDistinct("id").alias("repos")))
    w = Window.partitionBy("org_login").orderBy("run_id")
    ratio = F.col("repos") / F.col("prev_repos")
    return (per_run.withColumn("prev_run_id", F.lag("run_id").over(w))
                   .withColumn("prev_repos", F.lag("repos").over(w))
                   .withColumn("ratio", ratio.cast("double"))
                   .withColumn("dropped", F.coalesce(F.col("ratio") < F.lit(drop_ratio), F.lit(False)))
                   .select("run_id", "org_login", "repos", "prev_run_id", "prev_repos", "ratio", "dropped"))


def consistency_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and rule, the observations whose values can be compared and those that contradict
    themselves, each other or the repository's earlier observations.

    ``updated_before_created``; ``created_changed`` since the repository's last known creation
    time; ``name_mismatch`` and ``owner_mismatch`` with the full name; ``name_shared`` by several
    ids of a run. One shuffle by id serves deduplication and the look back; counts are then
    combined per (run, full name), which tells shared names, and per run.
    """
    before = Window.partitionBy("id").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    slash = F.instr("full_name", "/")
    obs = (dedupe(read_repo_snapshots(spark, data_dir).repartition("id"))
           .select(*typed_columns(), "run_id", "org_login", "full_name")
           .withColumn("known_created_at", F.last("created_at", ignorenulls=True).over(before))
           .withColumn("own_name", F.when(slash > 0, F.expr("substring(full_name, instr(full_name, '/') + 1)"))
                                    .when(slash == 0, "")))
    broken = {  # NULL where a compared value is
        "updated_before_created": F.col("updated_at") < F.col("created_at"),
        "created_changed": F.col("created_at") != F.col("known_created_at"),
        "name_mismatch": F.col("name") != F.col("own_name"),
        "owner_mismatch": F.lower(F.substring_index("full_name", "/", 1)) != F.lower("org_login"),
    }
    per_name = obs.groupBy("run_id", F.lower("full_name").alias("shared")).agg(
        F.count("full_name").alias("ids"),
        *[F.struct(F.count(c).alias("checked"), F.count_if(c).alias("violations")).alias(r) for r, c in broken.items()])
    shared = F.struct(F.col("ids").alias("checked"), F.when(F.col("ids") > 1, F.col("ids")).otherwise(0).alias("violations"))
    return (per_name.withColumn("name_shared", shared)
            .select("run_id", F.explode(F.array(*[
                F.struct(F.lit(r).alias("rule"), f"{r}.checked", f"{r}.violations") for r in [*broken, "name_shared"]])).alias("c"))
            .groupBy("run_id", "c.rule").agg(F.sum("c.checked").alias("checked"), F.sum("c.violations").alias("violations")))


def freshness_by_org(spark: SparkSession, data_dir: str, now: str = "2024-04-02 00:00:00") -> DataFrame:
    """Per requested organization: last fetch time over stored records and good landed pages,
    and its age in hours at ``now`` (UTC)."""
    stored = read_repo_snapshots(spark, data_dir).groupBy("org_login").agg(F.max("fetched_at").alias("t"))
    landed = (read_api_pages(spark, data_dir).where(F.col("status") == "ok")
              .groupBy("org_login").agg(F.max("fetched_at").alias("t")))
    last = stored.unionByName(landed).groupBy("org_login").agg(F.max("t").alias("last_fetched_at"))
    now_micros = _utc_micros(now)
    age = (F.lit(now_micros) - F.unix_micros("last_fetched_at")) / F.lit(3_600_000_000)
    return last.select("org_login", "last_fetched_at", age.cast("double").alias("age_hours"))


def _utc_micros(text: str) -> int:
    """Microseconds since the epoch of a UTC wall-clock time written as text."""
    t = dt.datetime.fromisoformat(text.replace("Z", "")).replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1_000_000)


# DuckDB reference SQL of the quality checks (see repolake.plans.sql_parts).
VALIDATE_RAW_ROWS_SQL = f"""
WITH f AS (
    SELECT id, run_id, fetched_at, list_sort(list_filter([
        CASE WHEN created_at IS NOT NULL AND {utc_timestamp_sql('created_at')} IS NULL
             THEN 'created_at' END,
        CASE WHEN forks_count IS NOT NULL AND try_cast(forks_count AS INTEGER) IS NULL
             THEN 'forks_count' END,
        CASE WHEN full_name IS NULL THEN 'full_name' END,
        CASE WHEN open_issues_count IS NOT NULL
                  AND try_cast(trunc(open_issues_count) AS INTEGER) IS NULL
             THEN 'open_issues_count' END,
        CASE WHEN size IS NOT NULL AND try_cast(trunc(size) AS INTEGER) IS NULL THEN 'size' END,
        CASE WHEN stargazers_count IS NOT NULL AND try_cast(stargazers_count AS INTEGER) IS NULL
             THEN 'stargazers_count' END,
        CASE WHEN updated_at IS NOT NULL AND {utc_timestamp_sql('updated_at')} IS NULL
             THEN 'updated_at' END,
        CASE WHEN watchers_count IS NOT NULL AND try_cast(watchers_count AS INTEGER) IS NULL
             THEN 'watchers_count' END
    ], lambda x: x IS NOT NULL)) AS failed_columns
    FROM repo_snapshots
)
SELECT * FROM f WHERE len(failed_columns) > 0"""

COMPLETENESS_PER_RUN_SQL = f"""
WITH typed AS (SELECT {TYPED_COLUMNS_SQL}, run_id FROM repo_snapshots),
u AS (UNPIVOT (SELECT run_id,
                      CAST(id IS NULL AS INT) AS id, CAST(organization IS NULL AS INT) AS organization,
                      CAST(name IS NULL AS INT) AS name, CAST(language IS NULL AS INT) AS language,
                      CAST(created_at IS NULL AS INT) AS created_at,
                      CAST(updated_at IS NULL AS INT) AS updated_at, CAST(size IS NULL AS INT) AS size,
                      CAST(stargazers_count IS NULL AS INT) AS stargazers_count,
                      CAST(watchers_count IS NULL AS INT) AS watchers_count,
                      CAST(forks_count IS NULL AS INT) AS forks_count,
                      CAST(open_issues_count IS NULL AS INT) AS open_issues_count,
                      CAST(archived IS NULL AS INT) AS archived, CAST(disabled IS NULL AS INT) AS disabled,
                      CAST(visibility IS NULL AS INT) AS visibility FROM typed)
      ON COLUMNS(* EXCLUDE (run_id)) INTO NAME column_name VALUE is_null)
SELECT run_id, column_name, avg(is_null) AS null_share FROM u GROUP BY run_id, column_name"""

DEDUPE_SNAPSHOT_SQL = """
SELECT * FROM repo_snapshots
QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY fetched_at DESC) = 1"""

DUPLICATE_RECORDS_SQL = """
WITH g AS (SELECT *, count(*) AS copies FROM repo_snapshots GROUP BY ALL)
SELECT run_id, id, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_exact,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM g GROUP BY run_id, id HAVING sum(copies) > 1"""

LATE_ROWS_SQL = """
SELECT s.id, s.run_id, s.org_login, s.fetched_at,
       CAST(floor((epoch_us(s.fetched_at) - epoch_us(r.finished_at)) / 1000000) AS BIGINT) AS delay_s
FROM repo_snapshots s JOIN scan_runs r USING (run_id)
WHERE r.finished_at IS NOT NULL AND s.fetched_at > r.finished_at"""

VOLUME_CHANGE_BY_ORG_SQL = """
WITH p AS (SELECT run_id, org_login, count(DISTINCT id) AS repos FROM repo_snapshots
           GROUP BY run_id, org_login),
l AS (SELECT *, lag(run_id) OVER w AS prev_run_id, lag(repos) OVER w AS prev_repos
      FROM p WINDOW w AS (PARTITION BY org_login ORDER BY run_id))
SELECT run_id, org_login, repos, prev_run_id, prev_repos,
       CAST(repos AS DOUBLE) / prev_repos AS ratio,
       coalesce(CAST(repos AS DOUBLE) / prev_repos < 0.5, false) AS dropped
FROM l"""

FRESHNESS_BY_ORG_SQL = """
WITH t AS (
    SELECT org_login, fetched_at FROM repo_snapshots
    UNION ALL SELECT org_login, fetched_at FROM api_pages WHERE status = 'ok'
)
SELECT org_login, max(fetched_at) AS last_fetched_at,
       (epoch_us(TIMESTAMPTZ '2024-04-02 00:00:00+00') - epoch_us(max(fetched_at))) / 3600000000.0
           AS age_hours
FROM t GROUP BY org_login"""

CONSISTENCY_PER_RUN_SQL = f"""
WITH {OBSERVATIONS_CTE_SQL},
o AS (
    SELECT obs.*, d.full_name,
           last_value(created_at IGNORE NULLS) OVER (
               PARTITION BY id ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known,
           CASE WHEN d.full_name IS NOT NULL
                THEN count(*) OVER (PARTITION BY run_id, lower(d.full_name)) > 1 END AS name_shared
    FROM obs JOIN (SELECT id, run_id, full_name FROM deduped) d USING (id, run_id)
),
r AS (
    SELECT run_id, unnest([
        {{'rule': 'updated_before_created', 'broken': updated_at < created_at}},
        {{'rule': 'created_changed', 'broken': created_at <> known}},
        {{'rule': 'name_mismatch',
          'broken': name <> CASE WHEN contains(full_name, '/') THEN substr(full_name, strpos(full_name, '/') + 1)
                                 WHEN full_name IS NOT NULL THEN '' END}},
        {{'rule': 'owner_mismatch', 'broken': lower(split_part(full_name, '/', 1)) <> lower(org_login)}},
        {{'rule': 'name_shared', 'broken': name_shared}}]) AS c
    FROM o
)
SELECT run_id, c.rule AS rule, count(c.broken) AS checked, count(*) FILTER (WHERE c.broken) AS violations
FROM r GROUP BY ALL"""
