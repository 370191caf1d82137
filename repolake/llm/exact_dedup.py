"""Exact duplicates of documents, against an immutable snapshot and within a new batch.

Texts are equal when nothing but white space sets them apart. Each distinct text is one group,
known by the SHA-256 of its text without white space. The snapshot's digests are dealt into
buckets, each with a static binary fuse filter of about nine bits per text. New digests are
first grouped among themselves, so copies within the batch never reach the filters more than
once. Most new texts stop at their bucket's filter; those it lets through join the snapshot's
exact digests, and a match counts only after the two texts are compared byte by byte.

The groups of a batch are combined before the shuffle, and members meet their group in a join
that adaptive execution can split, so one text may make up a third of all rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolake.llm import fuse_filter
from repolake.llm.tables import keep_decided, stored
from repolake.llm.text import WHITE_SPACE, text_or_empty
from repolake.operators.lookup import bounded_lookup

KEYS_PER_BUCKET = 50_000


def normalized(text: Column) -> Column:
    """The text without white space."""
    return F.translate(text, WHITE_SPACE, "")


def text_groups(members: DataFrame) -> DataFrame:
    """``(digest, first, members)`` per distinct text: ``first`` orders its rows, longest
    original text first, then lowest doc_id."""
    return members.groupBy("digest").agg(
        F.min(F.struct((-F.col("length")).alias("length"), "doc_id", "copy")).alias("first"),
        F.count(F.lit(1)).alias("members"))


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    """``(bucket, key, digest)``, with a 64-bit key of each digest."""
    key = F.xxhash64("digest")
    return groups.select(F.pmod(key, F.lit(buckets)).cast("long").alias("bucket"), key.alias("key"), "digest")


def bucket_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """``(bucket, filter)``: one binary fuse filter per bucket of digests."""
    def build(keys: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": keys["bucket"][:1],
                             "filter": [fuse_filter.build(keys["key"].to_numpy().view(np.uint64))]})

    return (_bucketed(groups, buckets).select("bucket", "key")
            .groupBy("bucket").applyInPandas(build, "bucket long, filter binary"))


def screen(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The digests of ``groups`` that their bucket's filter does not rule out."""
    def probe(keys: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if own.empty or keys.empty:
            return keys[["digest"]][:0]
        hits = fuse_filter.contains(own["filter"][0], keys["key"].to_numpy().view(np.uint64))
        return keys.loc[hits, ["digest"]]

    return (_bucketed(groups, buckets).groupBy("bucket").cogroup(filters.groupBy("bucket"))
            .applyInPandas(probe, "digest binary"))


def _texts(docs: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
    """``(digest, name)``: the normalized text of each wanted ``(digest, doc_id)``."""
    wanted = bounded_lookup(wanted.select(F.col("doc_id").alias("wanted_id")).distinct())
    text = normalized(text_or_empty())
    return (docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
                .select(F.unhex(F.sha2(text, 256)).alias("digest"), text.alias(name))
                .groupBy("digest").agg(F.first(name).alias(name)))


def exact_duplicates(docs: DataFrame, stored_part: Column | None = None) -> DataFrame:
    """``(doc_id, copy, digest, keep_id, group_size, kept)`` for every row of ``docs``; ``copy``
    is a hash of the original text.

    ``stored_part`` says which rows make up the snapshot that was there first; by default half
    of them, by hash of doc_id. The row that stays has the most code points in its original
    text, then the lowest doc_id. A null text counts as empty.
    Repeated rows count as members and share one verdict. An empty table gives an empty result.
    """
    if stored_part is None:
        stored_part = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    text = text_or_empty()
    members = stored(docs.select(
        F.col("doc_id").cast("long"), F.length(text).cast("long").alias("length"),
        F.xxhash64(text).alias("copy"),
        F.unhex(F.sha2(normalized(text), 256)).alias("digest"),
        F.coalesce(stored_part, F.lit(False)).alias("old")), "digests")
    before = stored(text_groups(members.where("old")), "snapshot")
    batch = stored(text_groups(members.where("NOT old")), "batch")
    buckets = max(before.count(), batch.count()) // KEYS_PER_BUCKET + 1
    passed = screen(batch, stored(bucket_filters(before, buckets), "filters"), buckets)
    found = stored(batch.join(passed, "digest", "left_semi")
                        .join(before.select("digest", F.col("first.doc_id").alias("before_id")), "digest")
                        .select("digest", F.col("first.doc_id").alias("batch_id"), "before_id"), "found")
    same = (_texts(docs, found.select(F.col("batch_id").alias("doc_id")), "new_text")
            .join(_texts(docs, found.select(F.col("before_id").alias("doc_id")), "old_text"), "digest")
            .where(F.col("new_text") == F.col("old_text")).select("digest"))
    # Groups on both sides of a confirmed match become one; all others stay as they are.
    merged = (batch.withColumn("old", F.lit(False)).unionByName(before.withColumn("old", F.lit(True)))
                   .join(bounded_lookup(same.withColumn("same", F.lit(True))), "digest", "left")
                   .withColumn("side", F.when(F.col("same"), F.lit(None)).otherwise(F.col("old"))))
    groups = (merged.groupBy("digest", "side").agg(
                  F.min("first").alias("best"), F.sum("members").alias("group_size"),
                  F.collect_list("old").alias("sides"))
              .select("digest", "best", "group_size", F.explode("sides").alias("old")))
    return members.join(stored(groups, "groups"), ["digest", "old"]).select(
        "doc_id", "copy", "digest", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("copy") == F.col("best.copy"))).alias("kept"))


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that stay: one of each group of equal texts."""
    return keep_decided(docs, exact_duplicates(docs, **options))
