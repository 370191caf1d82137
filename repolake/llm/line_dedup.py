"""Removal of boilerplate lines that spread over many sites.

The spread of a line is the number of distinct sites that hold it. A HyperLogLog sketch per
line hash estimates it (sketches merge by aggregation, so a line in a third of all documents
is combined before the shuffle); lines whose estimate lies near the limit get an exact
distinct count. A line over the limit stays only in the lowest-numbered document that has it:
mirrored documents lose their repeats, and no passage disappears from the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolake.llm.text import has_word, line_key, text_or_empty
from repolake.operators.lookup import DEFAULT_MAX_BROADCAST_ROWS, bounded_lookup, materialize

MAX_SITES = 10
# Sketches of 2**12 registers have a relative standard error of 1.6%; estimates within six
# of them, and at least one site, are counted exactly.
SKETCH_BITS = 12
EXACT_BAND = 0.1


def widespread_lines(lines: DataFrame, max_sites: int = MAX_SITES) -> DataFrame:
    """``(line, first)``: line hashes found on more than ``max_sites`` sites, with the lowest
    doc_id that has each. ``lines`` has doc_id, site (BIGINT) and line."""
    margin = max_sites * EXACT_BAND + 1
    spread = materialize(lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.min("doc_id").alias("first")).where(F.col("sites") >= max_sites - margin))
    near = bounded_lookup(spread.where(F.col("sites") <= max_sites + margin).select("line", "first"))
    exact = (lines.join(near, "line").groupBy("line", "site").agg(F.min("first").alias("first"))
                  .groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("first"))
                  .where(F.col("n") > max_sites))
    return (spread.where(F.col("sites") > max_sites + margin).select("line", "first")
                  .unionByName(exact.select("line", "first")))


def _hash_buckets(widespread: DataFrame, buckets: int) -> DataFrame:
    """One row with one array: the widespread lines by the remainder of their hash, so that a line
    is looked up among few others."""
    own = widespread.groupBy(F.pmod("line", F.lit(buckets)).cast("long").alias("id")).agg(
        F.collect_list(F.struct("line", "first")).alias("lines"))
    dense = widespread.sparkSession.range(buckets).join(own, "id", "left").select(
        "id", F.coalesce("lines", F.array().cast("array<struct<line: long, first: long>>")).alias("lines"))
    return dense.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "lines"))), lambda b: b["lines"]))


def remove_widespread_lines(docs: DataFrame, site: str = "source",
                            max_sites: int = MAX_SITES) -> DataFrame:
    """One row per row of ``docs``: ``row`` (its columns), ``clean_text``, ``n_lines`` and
    ``n_removed``.

    Up to 100,000 widespread lines go to every task, which cleans its texts where they lie; only if
    there are more do texts meet their lines in a join. Lines without a word are never removed. A null text is read as empty; null sites form one
    site and null doc_ids one document; repeated rows are cleaned alike, and different texts of one doc_id each by itself. A
    line repeated within the document that keeps it stays as it is there. An empty table gives an
    empty result.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.xxhash64(site).alias("site"), text_or_empty().alias("text"),
                        F.xxhash64(text_or_empty()).alias("copy"))
    lines = (keyed.select("doc_id", "copy", "site", F.posexplode(F.split("text", "\n")).alias("at", "text"))
                  .where(has_word(F.col("text")))
                  .select("doc_id", "copy", "site", "at", line_key(F.col("text")).alias("line")))
    widespread = materialize(widespread_lines(lines, max_sites))
    n_widespread = widespread.limit(DEFAULT_MAX_BROADCAST_ROWS + 1).count()
    if n_widespread <= DEFAULT_MAX_BROADCAST_ROWS:
        keyed = keyed.withColumn("buckets", _hash_buckets(widespread, n_widespread // 2 + 1).scalar())
        listed = lambda line: F.get("buckets", F.pmod(line_key(line), F.size("buckets")))
        gone = lambda line: F.exists(listed(line), lambda w: (w["line"] == line_key(line)) & ~w["first"].eqNullSafe(F.col("doc_id")))
        cleaned = keyed.select("row", F.split("text", "\n").alias("lines"), "buckets", "doc_id").select(
            "row", "lines", F.filter("lines", lambda line: ~gone(line)).alias("kept"))
    else:
        removed = (lines.join(widespread, "line").where(~F.col("doc_id").eqNullSafe(F.col("first")))
                        .groupBy(F.col("doc_id").alias("id"), F.col("copy").alias("own_copy")).agg(F.collect_set("at").alias("drop")))
        joined = keyed.join(removed, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("own_copy")), "left")
        cleaned = joined.select("row", F.split("text", "\n").alias("lines"), "drop").select(
            "row", "lines", F.when(F.col("drop").isNotNull(), F.filter(
                "lines", lambda line, at: ~F.array_contains("drop", at))).alias("kept"))
    kept = F.coalesce("kept", "lines")
    return cleaned.select("row", F.array_join(kept, "\n").alias("clean_text"), F.size("lines").cast("long").alias("n_lines"),
                          (F.size("lines") - F.size(kept)).cast("long").alias("n_removed"))
