"""Near-duplicate documents by SimHash, found by meet-in-the-middle ball hashing.

A fingerprint bit is set when it is set in more than half of the hashes of a document's word
shingles. Two fingerprints that differ in at most d bits have a value half-way between them,
at most d/2 bits from either. So every distinct fingerprint emits all variants within d/2
bits; fingerprints that share a variant are at most d bits apart, which is verified, and every
pair within d bits shares one.

The fingerprints around one variant are all within reach of each other and at most one ball
in number, so linking each to the next in order connects them without emitting all pairs.
Exact copies share a fingerprint and are never expanded.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolake.llm.tables import keep_decided, stored
from repolake.llm.text import text_or_empty
from repolake.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, as a signed integer; 0 without a word.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. A text with
    fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):  # bits of a very long text are counted in parts
        part = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        ones += part.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def document_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, copy, fingerprint)`` with the fingerprint as BIGINT and a hash of the text; a
    null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["copy"], pa.array(found, pa.int64())],
                                             ["doc_id", "copy", "fingerprint"])

    text = text_or_empty()
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("copy"), text.alias("text")).mapInArrow(
        run, "doc_id long, copy long, fingerprint long")


def near_pairs(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(u, v)`` that connect exactly the fingerprints within ``max_distance`` bits.

    ``fingerprints`` holds distinct values in column fingerprint; ``max_distance`` is even.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even: variants lie half-way between fingerprints")
    masks = [sum(1 << b for b in bits) for n in range(max_distance // 2 + 1)
             for bits in combinations(range(64), n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    value = F.col("fingerprint")
    ball = fingerprints.select(value, F.explode(F.lit(signed)).alias("mask")).select(
        value, value.bitwiseXOR(F.col("mask")).alias("variant"))
    previous = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    return (ball.select(previous.alias("u"), value.alias("v")).where(F.col("u").isNotNull())
                .distinct()
                .where(F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_distance))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, copy, fingerprint, component_id, kept)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits;
    component_id is the least doc_id reachable over links (null where no document of the group has
    one), and that document is kept. Documents without a word (null and empty texts too) have
    fingerprint 0 and are linked like any other. Repeated rows stay; an empty table gives an empty
    result.
    """
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "copy")
    marked = stored(document_fingerprints(docs, shingle_words), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min(order).alias("first"))
    components = connected_components(near_pairs(distinct.select("fingerprint"), max_distance))
    labels = (distinct.join(components, distinct["fingerprint"] == components["node"], "left")
                      .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("label")))
    groups = labels.groupBy("label").agg(F.min("first").alias("first"))
    members = stored(labels.select("fingerprint", "label").join(groups, "label")
                           .select("fingerprint", "first"), "components")
    return marked.join(members, "fingerprint").select(
        "doc_id", "copy", "fingerprint", F.col("first.doc_id").alias("component_id"),
        order.eqNullSafe(F.col("first")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that stay: the first document of each group of near duplicates."""
    return keep_decided(docs, near_duplicates(docs, **options))
