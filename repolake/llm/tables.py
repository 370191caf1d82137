"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolake.lake import Lake
from repolake.llm.text import text_or_empty
from repolake.operators.lookup import bounded_lookup


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    For results of costly tasks that several later steps read: unlike a checkpoint, the tasks
    run once, and an executor lost later loses nothing.
    """
    path = Lake.fresh(df.sparkSession, label).root
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_decided(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decided`` keeps, one of each set of equal kept rows.

    ``decided`` has a row ``(doc_id, copy, kept)`` for every row of ``docs``, where ``copy`` is the
    64-bit hash of the text (null read as empty). Rows to drop are looked up, so those that stay
    are not shuffled while the list of drops is small enough to broadcast.
    """
    decided = decided.select(F.col("doc_id").alias("id"), "copy", "kept")
    dropped = decided.where("NOT kept").select("id", "copy").distinct()
    again = (decided.where("kept").groupBy("id", "copy").agg(F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("id", "copy"))
    dropped, again = bounded_lookup(dropped), bounded_lookup(again)
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"),
                        F.xxhash64(text_or_empty()).alias("own_copy"))
    match = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_copy") == F.col("copy"))
    rest = keyed.join(dropped, match, "left_anti")
    return (rest.join(again, match, "left_anti")
                .unionByName(rest.join(again, match, "left_semi").dropDuplicates(["own_id", "own_copy"]))
                .select("row.*"))
