"""Column lists and schemas of every zone of the lake."""

from pyspark.sql import types as T

# The 14 repository fields the listing scan keeps, in the order of the raw snapshot.
RAW_FIELDS = [
    "id", "full_name", "name", "language", "created_at", "updated_at", "size",
    "stargazers_count", "watchers_count", "forks_count", "open_issues_count",
    "archived", "disabled", "visibility",
]

# Fields of a raw record that hold integers, booleans and strings respectively.
RAW_INTEGER_FIELDS = ["id", "size", "stargazers_count", "watchers_count", "forks_count",
                      "open_issues_count"]
RAW_BOOLEAN_FIELDS = ["archived", "disabled"]
RAW_STRING_FIELDS = ["full_name", "name", "language", "created_at", "updated_at", "visibility"]

RAW_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("stargazers_count", T.LongType()),
    T.StructField("watchers_count", T.LongType()),
    T.StructField("forks_count", T.LongType()),
    T.StructField("open_issues_count", T.LongType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("disabled", T.BooleanType()),
    T.StructField("visibility", T.StringType()),
])

# The curated history: one row per raw record of a batch, typed and enriched.
CURATED_FIELDS = [
    "id", "organization", "name", "language", "created_at", "updated_at", "size",
    "stargazers_count", "watchers_count", "forks_count", "open_issues_count",
    "archived", "disabled", "visibility", "language_count", "processed_at",
]

CURATED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("organization", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("stargazers_count", T.IntegerType()),
    T.StructField("watchers_count", T.IntegerType()),
    T.StructField("forks_count", T.IntegerType()),
    T.StructField("open_issues_count", T.IntegerType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("disabled", T.BooleanType()),
    T.StructField("visibility", T.StringType()),
    T.StructField("language_count", T.LongType()),
    T.StructField("processed_at", T.DateType()),
])

# Integer columns of the curated schema that are cast to 32 bits.
CURATED_INT_FIELDS = ["size", "stargazers_count", "watchers_count", "forks_count",
                      "open_issues_count"]

# Stored snapshot records: the raw fields as the scanner stored them, plus the run,
# the requested organization and the fetch time of the record's page.
SNAPSHOT_FIELDS = RAW_FIELDS + ["run_id", "org_login", "fetched_at"]

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("size", T.DoubleType()),
    T.StructField("stargazers_count", T.LongType()),
    T.StructField("watchers_count", T.LongType()),
    T.StructField("forks_count", T.LongType()),
    T.StructField("open_issues_count", T.DoubleType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("disabled", T.BooleanType()),
    T.StructField("visibility", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("org_login", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Landed listing pages: one row per page requested in a run.
PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("org_login", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("n_records", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SCAN_RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("trigger", T.StringType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("retries", T.IntegerType()),
    T.StructField("timeout_s", T.IntegerType()),
])

REQUEST_ATTEMPT_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("org_login", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.IntegerType()),
    T.StructField("rate_remaining", T.IntegerType()),
])

TRACKED_ORG_SCHEMA = T.StructType([
    T.StructField("org_id", T.LongType()),
    T.StructField("login", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

# Listing defaults: records per page and tries per page.
DEFAULT_PER_PAGE = 100
DEFAULT_RETRIES = 5
