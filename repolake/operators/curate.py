"""Curation of raw repository records: typing, owner, language frequency, date stamp.

The raw snapshot keeps 14 fields as sent by the listing. Curation types them,
replaces ``full_name`` by its upper-cased owner (``organization``), adds
``language_count`` -- the number of records of the same batch with exactly the
same language, 0 for a NULL language -- and stamps the processing date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolake.functions.columns import int32, owner_organization, utc_timestamp
from repolake.operators.lookup import DEFAULT_MAX_BROADCAST_ROWS, bounded_lookup
from repolake.schemas import CURATED_FIELDS, CURATED_INT_FIELDS

# Columns of a curated record before the batch-level language_count and processed_at.
STANDARD_FIELDS = CURATED_FIELDS[:14]


def typed_columns() -> list[Column]:
    """The 14 typed columns derived from the raw fields, in curated order."""
    cols: list[Column] = [
        F.col("id").cast("bigint").alias("id"),
        owner_organization("full_name").alias("organization"),
        F.col("name").cast("string").alias("name"),
        F.col("language").cast("string").alias("language"),
        utc_timestamp(F.col("created_at").cast("string")).alias("created_at"),
        utc_timestamp(F.col("updated_at").cast("string")).alias("updated_at"),
    ]
    cols += [int32(c).alias(c) for c in CURATED_INT_FIELDS]
    cols += [
        F.col("archived").try_cast("boolean").alias("archived"),
        F.col("disabled").try_cast("boolean").alias("disabled"),
        F.col("visibility").cast("string").alias("visibility"),
    ]
    return cols


def standardize(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type a raw batch: one projection, one output row per input row.

    ``keep`` names extra input columns (such as ``run_id``) carried through after
    the typed ones.
    """
    return raw.select(*typed_columns(), *[F.col(c) for c in keep])


def language_counts(df: DataFrame, batch_keys: Sequence[str] = ()) -> DataFrame:
    """Rows per non-NULL language within each batch: ``(*batch_keys, language, language_count)``."""
    return (df.where(F.col("language").isNotNull())
              .groupBy(*batch_keys, "language")
              .agg(F.count(F.lit(1)).alias("language_count")))


def with_language_count(df: DataFrame, batch_keys: Sequence[str] = (),
                        strategy: str = "aggregate",
                        max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``language_count``: records of the same batch with exactly the same language.

    ``strategy="aggregate"`` (the default) counts per language with a partial
    aggregation and joins the counts back through a size-checked broadcast, so the
    wide records are never shuffled by language -- a key with few, heavily skewed
    values. ``strategy="window"`` is ``count(language) OVER (PARTITION BY language)``,
    which sends every record of a language to one task; it reads the input once and
    so suits a source that must not be read twice.
    """
    if strategy == "window":
        w = Window.partitionBy(*batch_keys, "language")
        return df.withColumn("language_count", F.count("language").over(w))
    if strategy != "aggregate":
        raise ValueError(f"unknown strategy {strategy!r}")
    counts = bounded_lookup(language_counts(df, batch_keys), max_broadcast_rows)
    keys = [*batch_keys, "language"]
    joined = df.join(counts, on=keys, how="left")
    return joined.withColumn("language_count", F.coalesce("language_count", F.lit(0)).cast("bigint"))


def stamp(df: DataFrame, run_date: dt.date | str | Column | None = None) -> DataFrame:
    """Add ``processed_at``, the run's date; today's date (session time zone) when None."""
    if run_date is None:
        value = F.current_date()
    elif isinstance(run_date, Column):
        value = run_date.cast("date")
    else:
        value = F.lit(str(run_date)).cast("date")
    return df.withColumn("processed_at", value)


def curate(raw: DataFrame, run_date: dt.date | str | None = None,
           strategy: str = "aggregate") -> DataFrame:
    """Curate one raw batch into the 16 columns of the history."""
    typed = standardize(raw)
    counted = with_language_count(typed, strategy=strategy)
    return stamp(counted, run_date).select(*CURATED_FIELDS)


def curate_runs(snapshots: DataFrame, run_dates: DataFrame,
                strategy: str = "aggregate", keep_run_id: bool = False) -> DataFrame:
    """Curate stored records of many runs, each run as its own batch.

    ``snapshots`` carries ``run_id`` with the raw fields; ``run_dates`` maps
    ``run_id`` to ``run_date``. Languages are counted within each run only, so two
    runs of the same date keep separate counts though they share ``processed_at``.
    With ``keep_run_id`` the run is kept as a 17th column.
    """
    return finish_runs(standardize(snapshots, keep=["run_id"]), run_dates, strategy, keep_run_id)


def finish_runs(typed: DataFrame, run_dates: DataFrame, strategy: str = "aggregate",
                keep_run_id: bool = False) -> DataFrame:
    """Typed records of many runs with each run's language counts and date. Runs whose date is
    not known yet have none."""
    counted = with_language_count(typed, batch_keys=["run_id"], strategy=strategy)
    dates = bounded_lookup(run_dates.select("run_id", F.col("run_date").alias("processed_at")))
    extra = ["run_id"] if keep_run_id else []
    return counted.join(dates, on="run_id", how="left").select(*CURATED_FIELDS, *extra)
