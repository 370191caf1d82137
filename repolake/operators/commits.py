"""A log of which parts of a Parquet dataset count, so that a change shows all at once.

A dataset's rows lie in parts: batches of the history, publishes of the analytics dataset. A change
first writes new parts, which nobody reads yet, and then the next version of the log, a small table
with one row per part that counts. Readers take the newest complete version. A job killed before
that leaves the dataset as it was, and one killed after it has nothing left to do.

One job at a time may change a dataset; any number may read it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from repolake.lake import newest_version

_PARTS = "name string, run_id long, version int, without array<string>"


@dataclass(frozen=True)
class Part:
    """A part that counts: the run it holds, if it is of one; the version of the log that added it
    (of the history's log, for a publish); and files in it that were replaced since."""

    name: str
    run_id: int | None = None
    version: int | None = None
    without: tuple[str, ...] = ()


def _log(root: str) -> str:
    return f"{root}/_log"  # readers of the dataset's folder skip names with an underscore


def committed(spark: SparkSession, root: str) -> list[Part] | None:
    """The parts that count, or None for a dataset without a log."""
    version = newest_version(spark, _log(root))
    if version is None:
        return None
    rows = spark.read.schema(_PARTS).parquet(f"{_log(root)}/version={version}").collect()
    return [Part(r.name, r.run_id, r.version, tuple(r.without)) for r in rows]


def commit(spark: SparkSession, root: str, parts: Iterable[Part]) -> int:
    """Make ``parts`` the ones that count, new ones stamped with the new version; returns it."""
    version = (newest_version(spark, _log(root)) or 0) + 1
    rows = [astuple(p if p.version is not None else replace(p, version=version)) for p in parts]
    spark.createDataFrame(rows, _PARTS).coalesce(1).write.mode("overwrite").parquet(f"{_log(root)}/version={version}")
    return version


def file_in_part(path: str | Column = "_metadata.file_path", levels: int = 3) -> Column:
    """A data file's path from its uppermost partition folder on."""
    return F.substring_index(path, "/", -levels)
