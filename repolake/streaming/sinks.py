"""Exactly-once sinks for streaming jobs, built on ``foreachBatch``.

Spark replays an unfinished micro-batch after a restart with the same
``batch_id`` and the same input. Every sink here writes a micro-batch's output
to a folder named by its ``batch_id`` with overwrite, so a replay rewrites the
same files: nothing is lost and nothing is counted twice.

:class:`UpsertLog` receives the changed rows of an update-mode aggregation; the
current table is, per key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolake.lake import newest_version, path_exists

BATCH = "batch_id"

# Batches after which an update log is folded into a new base table.
FOLD_EVERY = 50


def batch_path(root: str, batch_id: int) -> str:
    """The folder of one micro-batch's output."""
    return f"{root}/{BATCH}={batch_id}"


class UpsertLog:
    """Log of keyed updates; reading keeps the latest batch's row per key.

    Every ``fold_every`` batches the current table is written as a new base, and readers take
    the newest complete base and the batches after it. So a read costs as much as the table
    and a few batches, however long the stream has run.
    """

    def __init__(self, root: str, keys: Sequence[str], schema: T.StructType, fold_every: int = FOLD_EVERY):
        self.root = root
        self.bases = f"{root}-base"
        self.keys = list(keys)
        self.schema = schema
        self.fold_every = fold_every

    def write(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        updates.write.mode("overwrite").parquet(batch_path(self.root, batch_id))
        if (batch_id + 1) % self.fold_every == 0 and newest_version(spark, self.bases) != batch_id:
            (self.read(spark).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
                 .write.mode("overwrite").parquet(f"{self.bases}/version={batch_id}"))

    def read(self, spark: SparkSession) -> DataFrame:
        full = T.StructType(self.schema.fields + [T.StructField(BATCH, T.LongType())])
        log, base = read_or_empty(spark, full, self.root), newest_version(spark, self.bases)
        if base is not None:
            folded = spark.read.schema(full).parquet(f"{self.bases}/version={base}")
            log = log.where(F.col(BATCH) > base).unionByName(folded)
        others = [f.name for f in self.schema.fields if f.name not in self.keys]
        latest = F.max_by(F.struct(*others), BATCH)
        return (log.groupBy(*self.keys).agg(latest.alias("_v"))
                   .select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in others])
                   .select(*[f.name for f in self.schema.fields]))


def read_or_empty(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """Parquet at ``path`` read with ``schema``; an empty frame before anything was written."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", name: str | None = None,
               processing_time: str | None = None):
    """Run ``stream`` through ``sink``.

    Without ``processing_time``, everything available now is processed and the query
    stops (a catch-up run; call again to pick up new files). With it (for example
    ``"1 minute"``), the query keeps running on that trigger and is returned; stop it
    with ``query.stop()``.
    """
    writer = (stream.writeStream.foreachBatch(sink).outputMode(output_mode)
                    .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return None
