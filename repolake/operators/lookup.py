"""Joins against small, derived tables whose size is checked before broadcasting.

An aggregate joined back onto a wide table (counts per language, the date of
each run, the end page of each scan) is usually tiny, and broadcasting it
spares a shuffle of the wide side -- which matters because the wide side is
skewed (one organization, one language may hold a third of the rows). The size
is never assumed: at most ``max_rows + 1`` rows are counted; when the table fits,
Spark broadcasts it. When it does not, the ordinary shuffle join runs and
adaptive execution splits skewed partitions.

The size check and the join share one computation of the small table: it is
checkpointed to the session's shared folder before counting, so the wide input
it is aggregated from is scanned once, not once for the check and again for the
join, and a lost executor never sends the join back to that input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolake.lake import ensure_checkpoint_dir

# Largest derived table sent to every executor, in rows.
DEFAULT_MAX_BROADCAST_ROWS = 100_000


def bounded_lookup(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df``, computed once, and marked for broadcast when it holds at most ``max_rows`` rows.

    ``df`` should be a dimension table or an aggregate. Its size is checked with a
    bounded count (at most ``max_rows + 1`` rows are produced), then the broadcast
    hint is added only within the bound. Beyond it the caller's join stays a
    shuffle join, and adaptive execution splits skewed partitions of the wide side.
    Either way the table is computed once (see :func:`materialize`).
    """
    small = materialize(df)
    if small.limit(max_rows + 1).count() > max_rows:
        return small
    return F.broadcast(small)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared folder named by
    ``spark.checkpoint.dir``; without such a folder, ``df`` unchanged (computed again
    by each action)."""
    spark = df.sparkSession
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        return df
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


# Most values a filter lists literally (so it is pushed into the Parquet scan).
DEFAULT_MAX_FILTER_VALUES = 10_000


def keep_values(df: DataFrame, column: str, values: DataFrame,
                max_values: int = DEFAULT_MAX_FILTER_VALUES) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the first column of ``values``.

    Within ``max_values`` distinct values the filter is a literal list, which reaches
    the Parquet scan and skips row groups; beyond it, a semi-join through
    :func:`bounded_lookup` does the same work without gathering the values.
    """
    distinct = values.select(F.col(values.columns[0]).alias(column)).distinct()
    rows = distinct.limit(max_values + 1).collect()
    if len(rows) <= max_values:
        return df.where(F.col(column).isin([r[0] for r in rows]))
    return df.join(bounded_lookup(distinct), on=column, how="left_semi").select(*df.columns)
