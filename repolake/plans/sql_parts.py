"""Shared pieces of the DuckDB reference SQL that tests compare the jobs with.

The reference SQL states each result independently of Spark, over the stored
tables registered as views under their own names, with DuckDB's time zone set
to UTC.
"""

# ISO-8601 text accepted as a timestamp: a date, optionally a time and a zone.
ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
)


def utc_timestamp_sql(column: str) -> str:
    """DuckDB expression reading ISO-8601 text as a UTC timestamp, NULL when unreadable."""
    return (f"CASE WHEN regexp_full_match(trim({column}), '{ISO_TIMESTAMP_PATTERN}') "
            f"THEN timezone('UTC', try_cast(trim({column}) AS TIMESTAMPTZ)) END")


# The 14 curated columns typed from raw snapshot columns.
TYPED_COLUMNS_SQL = f"""
    id,
    upper(split_part(full_name, '/', 1)) AS organization,
    name,
    language,
    {utc_timestamp_sql('created_at')} AS created_at,
    {utc_timestamp_sql('updated_at')} AS updated_at,
    try_cast(trunc(size) AS INTEGER) AS size,
    try_cast(stargazers_count AS INTEGER) AS stargazers_count,
    try_cast(watchers_count AS INTEGER) AS watchers_count,
    try_cast(forks_count AS INTEGER) AS forks_count,
    try_cast(trunc(open_issues_count) AS INTEGER) AS open_issues_count,
    archived,
    disabled,
    visibility"""

CURATED_COLUMNS_SQL = (
    "id, organization, name, language, created_at, updated_at, size, stargazers_count, "
    "watchers_count, forks_count, open_issues_count, archived, disabled, visibility, "
    "language_count, processed_at")

# Every stored run curated as its own batch, as a WITH-clause relation named backfill.
BACKFILL_CTE_SQL = f"""
typed AS (
    SELECT {TYPED_COLUMNS_SQL}, run_id FROM repo_snapshots
),
backfill AS (
    SELECT t.* EXCLUDE (run_id),
           CAST(CASE WHEN t.language IS NULL THEN 0
                     ELSE count(t.language) OVER (PARTITION BY t.run_id, t.language) END
                AS BIGINT) AS language_count,
           r.run_date AS processed_at,
           t.run_id AS run_id
    FROM typed t LEFT JOIN scan_runs r USING (run_id)
)"""

# Observations: one stored record per (run_id, id), the latest fetched, typed.
OBSERVATIONS_CTE_SQL = f"""
deduped AS (
    SELECT * FROM repo_snapshots
    QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY fetched_at DESC) = 1
),
obs AS (
    SELECT {TYPED_COLUMNS_SQL}, run_id, org_login, fetched_at FROM deduped
)"""


def json_field_sql(record: str, name: str, kind: str) -> str:
    """DuckDB expression for one typed field of a JSON record."""
    t = f"json_type({record}, '$.{name}')"
    text = f"json_extract_string({record}, '$.{name}')"
    if kind == "integer":
        return (f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN try_cast({text} AS BIGINT) "
                f"WHEN {t} = 'VARCHAR' AND regexp_full_match({text}, '[0-9]+') "
                f"THEN try_cast({text} AS BIGINT) END")
    if kind == "boolean":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST({text} AS BOOLEAN) END"
    return f"CASE WHEN {t} = 'VARCHAR' THEN {text} END"


_RAW_KINDS = [
    ("id", "integer"), ("full_name", "string"), ("name", "string"), ("language", "string"),
    ("created_at", "string"), ("updated_at", "string"), ("size", "integer"),
    ("stargazers_count", "integer"), ("watchers_count", "integer"), ("forks_count", "integer"),
    ("open_issues_count", "integer"), ("archived", "boolean"), ("disabled", "boolean"),
    ("visibility", "string"),
]

RAW_FROM_JSON_SQL = ",\n    ".join(f"{json_field_sql('rec', n, k)} AS {n}" for n, k in _RAW_KINDS)

# Records kept by the scanner's paging rules, per landed page: relation scan_records.
SCAN_RECORDS_CTE_SQL = f"""
checked AS (
    SELECT p.*, coalesce(r.per_page, 100) AS per_page,
           CASE WHEN p.body IS NOT NULL AND json_valid(p.body)
                     AND json_type(p.body) = 'ARRAY'
                THEN json_array_length(p.body) END AS n_parsed
    FROM api_pages p LEFT JOIN scan_runs r USING (run_id)
),
ends AS (
    SELECT run_id, org_login, min(page) AS end_page FROM checked
    WHERE status <> 'ok' OR n_parsed IS NULL OR n_parsed < per_page
    GROUP BY run_id, org_login
),
kept AS (
    SELECT c.* FROM checked c LEFT JOIN ends e USING (run_id, org_login)
    WHERE (e.end_page IS NULL OR c.page <= e.end_page) AND c.status = 'ok' AND c.n_parsed > 0
),
elements AS (
    SELECT run_id, org_login, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS rec FROM kept
),
scan_records AS (
    SELECT {RAW_FROM_JSON_SQL}, run_id, org_login FROM elements
)"""
