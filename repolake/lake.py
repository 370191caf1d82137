"""Locations of a lake's zones, and where jobs put their intermediate data.

Zones live under one root folder that every executor can reach. Jobs called
without an explicit root get a fresh folder under the session's
``spark.checkpoint.dir`` (the cluster's shared folder), so concurrent or repeated
runs never write over each other.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share")
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder; returns that folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/repolake-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (as Spark's Hadoop configuration sees it)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as tasks can open it like any local file, or None if it lies on another file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def numbered_folders(spark: SparkSession, path: str, column: str, committed_only: bool = False) -> list[int]:
    """Numbers of the folders ``<column>=<n>`` under ``path``; with ``committed_only``, only those
    whose write job committed (it left ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    numbers = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{column}="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not committed_only or fs.exists(marker):
                numbers.append(int(name.split("=", 1)[1]))
    return sorted(numbers)


def newest_version(spark: SparkSession, path: str) -> int | None:
    """The greatest complete version (folder ``version=<n>``) of a table under ``path``."""
    return max(numbered_folders(spark, path, "version", committed_only=True), default=None)


@dataclass(frozen=True)
class Lake:
    """Paths of the zones of one lake."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Lake":
        """A new, empty lake under the shared folder, for one run of a job."""
        return cls(f"{shared_dir(spark)}/repolake/{label}-{uuid.uuid4().hex[:12]}")

    @property
    def raw(self) -> str:
        return f"{self.root}/raw/repos"

    @property
    def history(self) -> str:
        return f"{self.root}/curated/history"

    @property
    def analytics(self) -> str:
        return f"{self.root}/analytics/repos"

    @property
    def tables(self) -> str:
        return f"{self.root}/tables"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/checkpoints"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])
