"""How repositories change across runs: current state, versions, moves, diffs and growth.

Every query here follows one repository across its observations ordered by
run. Windows and aggregates are keyed by ``id``: a repository has at most one
observation per run, so no key is hot however skewed organizations are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolake.functions.columns import null_safe_differs
from repolake.lake import Lake, newest_version, path_exists
from repolake.operators.lookup import bounded_lookup, keep_values, materialize
from repolake.operators.snapshots import latest_run_id, observe, observe_by_id, only_run
from repolake.plans.sql_parts import OBSERVATIONS_CTE_SQL
from repolake.sources.tables import read_repo_snapshots, read_scan_runs

CURRENT_VALUES = ["organization", "name", "language", "created_at", "updated_at", "size",
                  "stargazers_count", "forks_count", "open_issues_count", "archived", "visibility"]

TRACKED_ATTRIBUTES = ["organization", "name", "language", "visibility", "archived"]

DIFF_COLUMNS = ["organization", "name", "language", "created_at", "size", "stargazers_count",
                "watchers_count", "forks_count", "open_issues_count", "archived", "disabled",
                "visibility", "updated_at"]


def _by_run(*partition):
    return Window.partitionBy(*partition).orderBy("run_id")


def current_state(obs: DataFrame) -> DataFrame:
    """One row per id: values of its latest observation, first and last run, runs seen."""
    latest = F.max_by(F.struct(*CURRENT_VALUES), "run_id")
    return (obs.groupBy("id")
               .agg(latest.alias("_v"), F.min("run_id").alias("first_run_id"),
                    F.max("run_id").alias("last_run_id"),
                    F.count(F.lit(1)).cast("int").alias("runs_seen"))
               .select("id", *[F.col(f"_v.{c}").alias(c) for c in CURRENT_VALUES],
                       "first_run_id", "last_run_id", "runs_seen"))


def merge_run(current: DataFrame | None, run_obs: DataFrame) -> DataFrame:
    """Upsert one run's observations into a current-state table keyed by id.

    Ids of the run take its values; unseen ids are inserted; ids absent from the run
    keep their row. A run already merged (not newer than an id's last run) changes
    nothing, so merging the same run twice is a no-op.
    """
    incoming = run_obs.select("id", *CURRENT_VALUES, F.col("run_id").alias("_run"))
    if current is None:
        return incoming.select("id", *CURRENT_VALUES, F.col("_run").alias("first_run_id"),
                               F.col("_run").alias("last_run_id"), F.lit(1).alias("runs_seen"))
    joined = current.alias("c").join(incoming.alias("n"), on="id", how="full_outer")
    fresh = F.col("n._run").isNotNull() & (
        F.col("c.last_run_id").isNull() | (F.col("n._run") > F.col("c.last_run_id")))
    values = [F.when(fresh, F.col(f"n.{c}")).otherwise(F.col(f"c.{c}")).alias(c) for c in CURRENT_VALUES]
    return joined.select(
        "id", *values,
        F.coalesce("c.first_run_id", "n._run").alias("first_run_id"),
        F.when(fresh, F.col("n._run")).otherwise(F.col("c.last_run_id")).alias("last_run_id"),
        (F.coalesce("c.runs_seen", F.lit(0)) + F.when(fresh, 1).otherwise(0)).cast("int")
         .alias("runs_seen"),
    )


def merge_newer(current: DataFrame, newer: DataFrame) -> DataFrame:
    """Upsert the state that later runs add up to (see :func:`current_state`) into a current-state
    table that holds none of them."""
    c, n = current.alias("c"), newer.alias("n")
    values = [F.when(F.col("n.last_run_id").isNotNull(), F.col(f"n.{x}")).otherwise(F.col(f"c.{x}")).alias(x)
              for x in CURRENT_VALUES]
    return c.join(n, on="id", how="full_outer").select(
        "id", *values, F.coalesce("c.first_run_id", "n.first_run_id").alias("first_run_id"),
        F.coalesce("n.last_run_id", "c.last_run_id").alias("last_run_id"),
        (F.coalesce("c.runs_seen", F.lit(0)) + F.coalesce("n.runs_seen", F.lit(0))).alias("runs_seen"))


def repo_current_merge(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """The lake's current-state table, one row per repository ever observed, after merging every
    stored run that it lacks.

    Runs are merged in ascending order, so what several runs add is computed in one aggregation
    keyed by id and upserted at once; runs merged before change nothing, and repositories
    missing from new runs keep their row. Where records of older runs arrived late, the
    repositories in those runs are merged anew from all of theirs. Each merge writes a new version
    of the table; the newest complete one is current, so a failed merge leaves the table as it was.
    """
    lake = lake or Lake.fresh(spark, "current")
    versions = lake.path("tables", "repo_current")
    snapshots = read_repo_snapshots(spark, data_dir)
    number = newest_version(spark, versions)
    runs = materialize(snapshots.groupBy("run_id").agg(F.count(F.lit(1)).alias("records")))
    if number is None:
        merged = current_state(observe_by_id(snapshots))
    else:
        current = spark.read.parquet(f"{versions}/version={number}")
        changed = runs
        if path_exists(spark, merged_runs := f"{versions}-runs/version={number}"):
            changed = runs.join(spark.read.parquet(merged_runs), ["run_id", "records"], "left_anti")
        changed = [r.run_id for r in changed.select("run_id").collect()]
        if not changed:
            return current
        last = current.agg(F.max("last_run_id")).first()[0]
        if last is not None and min(changed) <= last:
            ids = snapshots.where(F.col("run_id").isin(changed)).select("id").distinct()
            anew = current_state(observe_by_id(snapshots.join(ids, "id", "left_semi")))
            merged = current.join(ids, "id", "left_anti").unionByName(anew)
        else:
            merged = merge_newer(current, current_state(observe_by_id(snapshots.where(F.col("run_id").isin(changed)))))
    runs.write.mode("overwrite").parquet(f"{versions}-runs/version={(number or 0) + 1}")
    target = f"{versions}/version={(number or 0) + 1}"
    merged.write.mode("overwrite").parquet(target)  # over what a failed merge left, if anything
    return spark.read.parquet(target)


def repo_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each repository: stretches of unchanged organization, name, language,
    visibility and archived flag, walking its observations by run."""
    obs = observe_by_id(read_repo_snapshots(spark, data_dir))
    w = _by_run("id")
    changed = F.lit(False)
    for c in TRACKED_ATTRIBUTES:
        changed = changed | null_safe_differs(F.col(c), F.lag(c).over(w))
    starts = F.when(F.lag("run_id").over(w).isNull() | changed, 1).otherwise(0)
    numbered = (obs.withColumn("_start", starts)
                   .withColumn("version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy("id", "version")
                    .agg(*[F.min_by(c, "run_id").alias(c) for c in TRACKED_ATTRIBUTES],
                         F.min("run_id").alias("valid_from_run"),
                         F.max("run_id").alias("valid_to_run"))
                    .select("id", F.col("version").cast("int"), *TRACKED_ATTRIBUTES,
                            "valid_from_run", "valid_to_run"))


def history_as_of(spark: SparkSession, data_dir: str, as_of: dt.date | str = "2024-03-15") -> DataFrame:
    """Each repository as last observed by a run dated on or before ``as_of``."""
    runs = (read_scan_runs(spark, data_dir)
            .where(F.col("run_date") <= F.lit(str(as_of)).cast("date")).select("run_id"))
    obs = observe_by_id(keep_values(read_repo_snapshots(spark, data_dir), "run_id", runs))
    latest = F.max_by(F.struct("organization", "name", "language", "stargazers_count",
                               "archived", "visibility", "run_id"), "run_id")
    return (obs.groupBy("id").agg(latest.alias("_v"))
               .select("id", "_v.organization", "_v.name", "_v.language", "_v.stargazers_count",
                       "_v.archived", "_v.visibility", "_v.run_id"))


def _two_newest_runs(snapshots: DataFrame):
    runs = [r[0] for r in snapshots.select("run_id").distinct()
            .orderBy(F.col("run_id").desc()).limit(2).collect()]
    return runs[1], runs[0]


def snapshot_diff(spark: SparkSession, data_dir: str, run_a=None, run_b=None) -> DataFrame:
    """Repositories added, removed or changed between runs ``run_a`` and ``run_b``.

    Defaults to the two newest stored runs. ``changed_columns`` lists the differing
    columns in ascending order (NULL equals NULL); it is empty for added and removed.
    """
    snapshots = read_repo_snapshots(spark, data_dir)
    if run_a is None or run_b is None:
        newest = _two_newest_runs(snapshots)
        run_a = newest[0] if run_a is None else run_a
        run_b = newest[1] if run_b is None else run_b
    a = observe_by_id(only_run(snapshots, run_a)).select("id", *[F.col(c).alias(f"a_{c}") for c in DIFF_COLUMNS])
    b = observe_by_id(only_run(snapshots, run_b)).select("id", *[F.col(c).alias(f"b_{c}") for c in DIFF_COLUMNS])
    a = a.withColumn("_in_a", F.lit(True))
    b = b.withColumn("_in_b", F.lit(True))
    joined = a.join(b, on="id", how="full_outer")
    diffs = F.array_sort(F.filter(F.array(*[
        F.when(null_safe_differs(F.col(f"a_{c}"), F.col(f"b_{c}")), F.lit(c)) for c in DIFF_COLUMNS
    ]), lambda x: x.isNotNull()))
    change = (F.when(F.col("_in_a").isNull(), "added")
               .when(F.col("_in_b").isNull(), "removed")
               .when(F.size(diffs) > 0, "changed"))
    empty = F.array().cast("array<string>")
    return (joined.select("id", change.alias("change"),
                          F.when(F.col("_in_a") & F.col("_in_b"), diffs).otherwise(empty)
                           .alias("changed_columns"))
                  .where(F.col("change").isNotNull()))


def star_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository: stars at its first and last observation, the gain, and runs seen."""
    obs = observe_by_id(read_repo_snapshots(spark, data_dir))
    return _star_growth(obs)


def _star_growth(obs: DataFrame) -> DataFrame:
    first = F.min_by(F.struct("stargazers_count"), "run_id")
    last = F.max_by(F.struct("stargazers_count"), "run_id")
    agg = obs.groupBy("id").agg(first.alias("_f"), last.alias("_l"),
                                F.count(F.lit(1)).cast("int").alias("runs_seen"))
    return agg.select("id", F.col("_f.stargazers_count").alias("first_stars"),
                      F.col("_l.stargazers_count").alias("last_stars"),
                      (F.col("_l.stargazers_count") - F.col("_f.stargazers_count")).alias("gain"),
                      "runs_seen")


def fastest_growing(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` repositories with the largest star gain, with their latest owner and name."""
    obs = observe_by_id(read_repo_snapshots(spark, data_dir))
    first = F.min_by(F.struct("stargazers_count"), "run_id")
    last = F.max_by(F.struct("stargazers_count", "organization", "name"), "run_id")
    per_id = (obs.groupBy("id").agg(first.alias("_f"), last.alias("_l"))
                 .select("id", "_l.organization", "_l.name",
                         (F.col("_l.stargazers_count") - F.col("_f.stargazers_count")).alias("gain"))
                 .where(F.col("gain").isNotNull()))
    top = per_id.orderBy(F.col("gain").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("gain").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "organization",
                      "name", "gain")


def active_repos_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and organization: observations, and those updated since the id's previous one."""
    obs = observe_by_id(read_repo_snapshots(spark, data_dir))
    prev = F.lag("updated_at").over(_by_run("id"))
    active = F.coalesce(F.col("updated_at") > prev, F.lit(False))
    return (obs.withColumn("_active", active)
               .groupBy("run_id", "organization")
               .agg(F.count(F.lit(1)).alias("repos"),
                    F.count(F.when(F.col("_active"), 1)).alias("active")))


def new_repos_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and organization (of the first observation): ids seen for the first time."""
    obs = observe_by_id(read_repo_snapshots(spark, data_dir))
    first = obs.groupBy("id").agg(F.min_by(F.struct("run_id", "organization"), "run_id").alias("_f"))
    return (first.groupBy(F.col("_f.run_id").alias("run_id"), F.col("_f.organization").alias("organization"))
                 .agg(F.count(F.lit(1)).alias("new_repos")))


def vanished_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories whose last observation is before the newest stored run."""
    snapshots = read_repo_snapshots(spark, data_dir)
    newest = latest_run_id(snapshots)
    last = F.max_by(F.struct("run_id", "organization", "name"), "run_id")
    per_id = observe_by_id(snapshots).groupBy("id").agg(last.alias("_l"))
    return (per_id.where(F.col("_l.run_id") < F.lit(newest))
                  .select("id", F.col("_l.run_id").alias("last_run_id"),
                          F.col("_l.organization").alias("organization"),
                          F.col("_l.name").alias("name")))


def repo_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renames and transfers between consecutive observations of a repository."""
    obs = observe_by_id(read_repo_snapshots(spark, data_dir))
    w = _by_run("id")
    moved = (obs.select("id", "run_id",
                        F.lag("organization").over(w).alias("old_organization"),
                        F.col("organization").alias("new_organization"),
                        F.lag("name").over(w).alias("old_name"),
                        F.col("name").alias("new_name"))
                .where(F.col("old_organization").isNotNull() & F.col("new_organization").isNotNull()
                       & F.col("old_name").isNotNull() & F.col("new_name").isNotNull()))
    org_changed = F.col("old_organization") != F.col("new_organization")
    name_changed = F.col("old_name") != F.col("new_name")
    kind = (F.when(org_changed & ~name_changed, "transfer")
             .when(name_changed & ~org_changed, "rename")
             .otherwise("both"))
    return moved.where(org_changed | name_changed).withColumn("kind", kind)


def archived_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and unarchive events: archived flag changes between consecutive non-NULL values."""
    obs = observe_by_id(read_repo_snapshots(spark, data_dir)).where(F.col("archived").isNotNull())
    prev = F.lag("archived").over(_by_run("id"))
    return (obs.select("id", "run_id", F.col("archived").alias("to_archived"), prev.alias("_prev"))
               .where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("to_archived")))
               .drop("_prev"))


def language_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories whose detected language changed between consecutive observations that
    name one (an observation without a language is skipped, not counted as a change),
    with the repository's organization and name at the change."""
    obs = observe_by_id(read_repo_snapshots(spark, data_dir)).where(F.col("language").isNotNull())
    prev = F.lag("language").over(_by_run("id"))
    return (obs.select("id", "run_id", "organization", "name", prev.alias("from_language"),
                       F.col("language").alias("to_language"))
               .where(F.col("from_language").isNotNull()
                      & (F.col("from_language") != F.col("to_language"))))


PANEL_VALUES = ["organization", "name", "language", "stargazers_count", "forks_count", "open_issues_count",
                "archived", "run_id"]


def daily_repo_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per repository and day from its first to its last observation; days without one
    (``observed`` is false) repeat the values of the day before.

    Each observation is spread over the days until the next, so nothing is joined with a
    calendar, and one shuffle by id serves every step.
    """
    dates = bounded_lookup(read_scan_runs(spark, data_dir).select("run_id", F.col("run_date").alias("seen")))
    daily = (observe_by_id(read_repo_snapshots(spark, data_dir)).join(dates, "run_id")
             .groupBy("id", "seen").agg(F.max_by(F.struct(*PANEL_VALUES), "run_id").alias("v")))
    following = F.lead("seen").over(Window.partitionBy("id").orderBy("seen"))
    until = F.coalesce(F.date_sub(following, 1), F.col("seen"))
    values = [F.col(f"v.{c}") for c in PANEL_VALUES]
    return (daily.withColumn("until", until)
                 .select("id", "seen", "v", F.explode(F.sequence("seen", "until")).alias("date"))
                 .select("id", "date", *values, (F.col("date") == F.col("seen")).alias("observed")))


# DuckDB reference SQL of the change queries (see repolake.plans.sql_parts).
REPO_CURRENT_MERGE_SQL = f"""WITH {OBSERVATIONS_CTE_SQL},
spans AS (SELECT id, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
                 CAST(count(*) AS INTEGER) AS runs_seen FROM obs GROUP BY id),
latest AS (SELECT * FROM obs QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC) = 1)
SELECT l.id, organization, name, language, created_at, updated_at, size, stargazers_count,
       forks_count, open_issues_count, archived, visibility, first_run_id, last_run_id, runs_seen
FROM latest l JOIN spans s ON l.id = s.id"""

REPO_VERSIONS_SQL = f"""WITH {OBSERVATIONS_CTE_SQL},
marked AS (
    SELECT *, CASE WHEN lag(run_id) OVER w IS NULL
                     OR organization IS DISTINCT FROM lag(organization) OVER w
                     OR name IS DISTINCT FROM lag(name) OVER w
                     OR language IS DISTINCT FROM lag(language) OVER w
                     OR visibility IS DISTINCT FROM lag(visibility) OVER w
                     OR archived IS DISTINCT FROM lag(archived) OVER w THEN 1 ELSE 0 END AS s
    FROM obs WINDOW w AS (PARTITION BY id ORDER BY run_id)
),
numbered AS (SELECT *, sum(s) OVER (PARTITION BY id ORDER BY run_id) AS version FROM marked)
SELECT id, CAST(version AS INTEGER) AS version,
       arg_min(organization, run_id) AS organization, arg_min(name, run_id) AS name,
       arg_min(language, run_id) AS language, arg_min(visibility, run_id) AS visibility,
       arg_min(archived, run_id) AS archived,
       min(run_id) AS valid_from_run, max(run_id) AS valid_to_run
FROM numbered GROUP BY id, version"""

HISTORY_AS_OF_SQL = f"""WITH {OBSERVATIONS_CTE_SQL}
SELECT id, organization, name, language, stargazers_count, archived, visibility, run_id FROM obs
WHERE run_id IN (SELECT run_id FROM scan_runs WHERE run_date <= DATE '2024-03-15')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC) = 1"""

SNAPSHOT_DIFF_SQL = f"""WITH {OBSERVATIONS_CTE_SQL},
runs AS (SELECT DISTINCT run_id FROM repo_snapshots ORDER BY run_id DESC LIMIT 2),
a AS (SELECT * FROM obs WHERE run_id = (SELECT min(run_id) FROM runs)),
b AS (SELECT * FROM obs WHERE run_id = (SELECT max(run_id) FROM runs)),
j AS (
    SELECT coalesce(a.id, b.id) AS id, a.id IS NOT NULL AS in_a, b.id IS NOT NULL AS in_b,
           list_sort(list_filter([
             CASE WHEN a.archived IS DISTINCT FROM b.archived THEN 'archived' END,
             CASE WHEN a.created_at IS DISTINCT FROM b.created_at THEN 'created_at' END,
             CASE WHEN a.disabled IS DISTINCT FROM b.disabled THEN 'disabled' END,
             CASE WHEN a.forks_count IS DISTINCT FROM b.forks_count THEN 'forks_count' END,
             CASE WHEN a.language IS DISTINCT FROM b.language THEN 'language' END,
             CASE WHEN a.name IS DISTINCT FROM b.name THEN 'name' END,
             CASE WHEN a.open_issues_count IS DISTINCT FROM b.open_issues_count
                  THEN 'open_issues_count' END,
             CASE WHEN a.organization IS DISTINCT FROM b.organization THEN 'organization' END,
             CASE WHEN a.size IS DISTINCT FROM b.size THEN 'size' END,
             CASE WHEN a.stargazers_count IS DISTINCT FROM b.stargazers_count
                  THEN 'stargazers_count' END,
             CASE WHEN a.updated_at IS DISTINCT FROM b.updated_at THEN 'updated_at' END,
             CASE WHEN a.visibility IS DISTINCT FROM b.visibility THEN 'visibility' END,
             CASE WHEN a.watchers_count IS DISTINCT FROM b.watchers_count THEN 'watchers_count' END
           ], lambda x: x IS NOT NULL)) AS cols
    FROM a FULL OUTER JOIN b ON a.id = b.id
)
SELECT id, CASE WHEN NOT in_a THEN 'added' WHEN NOT in_b THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_a AND in_b THEN cols ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE NOT in_a OR NOT in_b OR len(cols) > 0"""

STAR_GROWTH_SQL = f"""WITH {OBSERVATIONS_CTE_SQL},
f AS (SELECT id, stargazers_count AS first_stars FROM obs
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id) = 1),
l AS (SELECT id, stargazers_count AS last_stars FROM obs
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC) = 1),
n AS (SELECT id, CAST(count(*) AS INTEGER) AS runs_seen FROM obs GROUP BY id)
SELECT id, first_stars, last_stars, last_stars - first_stars AS gain, runs_seen
FROM f JOIN l USING (id) JOIN n USING (id)"""

FASTEST_GROWING_SQL = f"""WITH {OBSERVATIONS_CTE_SQL},
f AS (SELECT id, stargazers_count AS first_stars FROM obs
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id) = 1),
l AS (SELECT id, stargazers_count AS last_stars, organization, name FROM obs
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC) = 1),
g AS (SELECT id, organization, name, last_stars - first_stars AS gain FROM f JOIN l USING (id)
      WHERE last_stars - first_stars IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY gain DESC, id) AS INTEGER) AS rank, id, organization, name, gain
FROM g ORDER BY gain DESC, id LIMIT 100"""

ACTIVE_REPOS_PER_RUN_SQL = f"""WITH {OBSERVATIONS_CTE_SQL},
m AS (SELECT *, coalesce(updated_at > lag(updated_at) OVER (PARTITION BY id ORDER BY run_id), false)
                AS active FROM obs)
SELECT run_id, organization, count(*) AS repos, count(*) FILTER (WHERE active) AS active
FROM m GROUP BY run_id, organization"""

NEW_REPOS_PER_RUN_SQL = f"""WITH {OBSERVATIONS_CTE_SQL},
f AS (SELECT id, run_id, organization FROM obs
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id) = 1)
SELECT run_id, organization, count(*) AS new_repos FROM f GROUP BY run_id, organization"""

VANISHED_REPOS_SQL = f"""WITH {OBSERVATIONS_CTE_SQL},
l AS (SELECT id, run_id AS last_run_id, organization, name FROM obs
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC) = 1)
SELECT * FROM l WHERE last_run_id < (SELECT max(run_id) FROM repo_snapshots)"""

REPO_MOVES_SQL = f"""WITH {OBSERVATIONS_CTE_SQL},
m AS (
    SELECT id, run_id, lag(organization) OVER w AS old_organization, organization AS new_organization,
           lag(name) OVER w AS old_name, name AS new_name
    FROM obs WINDOW w AS (PARTITION BY id ORDER BY run_id)
)
SELECT *, CASE WHEN old_organization <> new_organization AND old_name = new_name THEN 'transfer'
               WHEN old_name <> new_name AND old_organization = new_organization THEN 'rename'
               ELSE 'both' END AS kind
FROM m
WHERE old_organization IS NOT NULL AND new_organization IS NOT NULL
  AND old_name IS NOT NULL AND new_name IS NOT NULL
  AND (old_organization <> new_organization OR old_name <> new_name)"""

ARCHIVED_TRANSITIONS_SQL = f"""WITH {OBSERVATIONS_CTE_SQL},
m AS (SELECT id, run_id, archived AS to_archived,
             lag(archived) OVER (PARTITION BY id ORDER BY run_id) AS prev
      FROM obs WHERE archived IS NOT NULL)
SELECT id, run_id, to_archived FROM m WHERE prev IS NOT NULL AND prev <> to_archived"""

LANGUAGE_CHANGES_SQL = f"""WITH {OBSERVATIONS_CTE_SQL},
m AS (SELECT id, run_id, organization, name,
             lag(language) OVER (PARTITION BY id ORDER BY run_id) AS from_language,
             language AS to_language
      FROM obs WHERE language IS NOT NULL)
SELECT * FROM m WHERE from_language IS NOT NULL AND from_language <> to_language"""

DAILY_REPO_PANEL_SQL = f"""WITH {OBSERVATIONS_CTE_SQL},
dated AS (
    SELECT obs.*, r.run_date AS date FROM obs JOIN scan_runs r USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY id, r.run_date ORDER BY run_id DESC) = 1
),
days AS (
    SELECT id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM dated GROUP BY id
)
SELECT d.id, d.date, o.organization, o.name, o.language, o.stargazers_count, o.forks_count,
       o.open_issues_count, o.archived, o.run_id, o.date = d.date AS observed
FROM days d ASOF JOIN dated o ON d.id = o.id AND d.date >= o.date"""
