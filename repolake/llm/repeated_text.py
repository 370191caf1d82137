"""Removal of byte strings that occur more than once anywhere in a corpus.

Every string of ``span`` bytes that starts at two places, in one document or in two, is removed
wherever it occurs. This is what a suffix array of the whole corpus shows as neighbours with a
common prefix of ``span`` bytes; here only a content-chosen sample of the suffixes is sorted,
and the verdict on all others is induced from it:

1. Each document is cut into phrases: runs of neighbouring strings that share the same anchor,
   the 32-byte gram with the least hash within the string. The anchor depends on the string's
   bytes alone, so equal strings have equal anchors wherever they lie. There is about one
   phrase per 85 bytes, and an anchor that occurs once rules its whole phrase out.
2. Phrases are grouped by anchor and by the hash of all bytes they cover. Where the whole
   phrase occurs again, all its strings do. This settles copies and the inside of passages.
3. What is left are phrases at the edge of repeated passages, which share an anchor but not all
   bytes. One phrase of each content is looked at string by string, all phrases of an anchor
   together; where an anchor has too many, their strings are dealt out instead.

Strings are compared by two 64-bit hashes: in step 2 those of anchor and content, in step 3 two of
the string. No
pairs are formed: a passage in a third of all documents gives one row per occurrence, combined
before the shuffle or met in joins that adaptive execution can split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolake.llm.tables import stored
from repolake.llm.text import text_or_empty

SPAN = 200
GRAM = 32
# Most rows of anchors, phrases or removed runs that are broadcast, at up to 40 bytes each.
MAX_BROADCAST = 1_000_000
# Most phrases of one anchor that are compared in one task.
MAX_TOGETHER = 5_000


def _gram_hashes(data: bytes) -> np.ndarray:
    """64-bit hash of every ``GRAM``-byte string, each joined from the hashes of its halves."""
    h = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    size = 1
    while size < GRAM:
        h = h[:-size] * np.uint64(0x9E3779B97F4A7C15) + h[size:] * np.uint64(0xC2B2AE3D27D4EB4F)
        h ^= h >> np.uint64(29)
        size *= 2
    return h * np.uint64(0xFF51AFD7ED558CCD)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` consecutive ones."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:])


def phrases(data: bytes, span: int = SPAN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of each phrase's strings, and the hash of its anchor."""
    if len(data) < span:
        none = np.empty(0, np.int64)
        return none, none, none
    hashes = _gram_hashes(data)
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    anchor = (_sliding_least(ranked, span - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor)) - 1
    return first, last, hashes[anchor[first]].view(np.int64)


def _signed(digest: int) -> int:
    return digest - (1 << 64) if digest >> 63 else digest


def _keyed(docs: DataFrame, *others: Column) -> DataFrame:
    """Documents as bytes, told apart by doc_id and a hash of the text. A missing doc_id is read as 0 and
    gives other hashes, so that neither is ever null."""
    text = text_or_empty()
    return docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.xxhash64(text, F.col("doc_id").isNull()).alias("copy"),
                       F.encode(text, "UTF-8").alias("data"), *others)


def corpus_phrases(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """``(doc_id, copy, first, last, anchor, content)``: every phrase of every document."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):  # a part at a time bounds the rows held
                part, found = batch[at:at + 500], []
                for data in part["data"]:
                    first, last, anchor = phrases(data, span)
                    content = [_signed(xxhash.xxh3_64_intdigest(data[a:b + span]))
                               for a, b in zip(first.tolist(), last.tolist())]
                    found.append((first, last, anchor, np.array(content, np.int64)))
                counts = [len(f[0]) for f in found]
                columns = dict(zip(("first", "last", "anchor", "content"), map(np.concatenate, zip(*found))))
                yield pd.DataFrame({"doc_id": part["doc_id"].repeat(counts).to_numpy(),
                                    "copy": part["copy"].repeat(counts).to_numpy()} | columns)

    return _keyed(docs).mapInPandas(
        run, "doc_id long, copy long, first int, last int, anchor long, content long")


def _lookup(df: DataFrame, rows: int) -> DataFrame:
    """``df``, broadcast when the ``rows`` rows it was made from are within the bound."""
    return F.broadcast(df) if rows <= MAX_BROADCAST else df


def _string_hashes(grams: np.ndarray, starts: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of the ``span``-byte string at each start, joined from its grams."""
    total, other = np.uint64(0), np.uint64(0)
    for at in [*range(0, span - GRAM, GRAM), span - GRAM]:
        gram = grams[starts + at]
        total = (total ^ gram) * np.uint64(0x9FB21C651E98DF25)
        total ^= total >> np.uint64(32)
        other = (other + (gram ^ (gram >> np.uint64(31)))) * np.uint64(0xD6E8FEB86659FD93)
        other ^= other >> np.uint64(29)
    return total.view(np.int64), other.view(np.int64)


def _strings(part: pd.DataFrame, span: int) -> pd.DataFrame:
    """``(string, check, row, start)``: hashes of every string of the phrases in ``part``, whose
    ``data`` are the bytes they cover, with the phrase's row number."""
    sizes = part["data"].map(len).to_numpy()
    counts = sizes - span + 1
    row = np.repeat(np.arange(len(part)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    grams = _gram_hashes(b"".join(part["data"]))
    string, check = _string_hashes(grams, (np.cumsum(sizes) - sizes)[row] + within, span)
    return pd.DataFrame({"string": string, "check": check, "row": row,
                         "start": part["first"].to_numpy()[row] + within})


def _edge_data(docs: DataFrame, edges: DataFrame, span: int) -> DataFrame:
    """``edges`` with ``data``, the bytes that each phrase covers."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, copy, r["first"], r["anchor"], r["contents"], data[r["first"]:r["last"] + span])
                    for doc_id, copy, data, found in batch.itertuples(index=False) for r in found]
            yield pd.DataFrame(rows, columns=["doc_id", "copy", "first", "anchor", "contents", "data"])

    lists = edges.groupBy("doc_id", "copy").agg(
        F.collect_list(F.struct("first", "last", "anchor", "contents")).alias("found"))
    return _keyed(docs).join(_lookup(lists, edges.count()), ["doc_id", "copy"]).mapInPandas(
        run, "doc_id long, copy long, first int, anchor long, contents long, data binary")


def _repeated_near(edges: DataFrame, span: int) -> DataFrame:
    """Ranges of the repeated strings of ``edges``, comparing the phrases of an anchor in one task.

    A task reads its phrases in order of anchor and holds those of one anchor, and a batch, at
    a time.
    """
    def compare(part: pd.DataFrame) -> pd.DataFrame:
        found = _strings(part, span)
        order = np.lexsort((found["check"], found["string"]))
        string, check = found["string"].to_numpy()[order], found["check"].to_numpy()[order]
        same = (string[1:] == string[:-1]) & (check[1:] == check[:-1])
        again = np.zeros(len(found), bool)
        again[order] = np.append(same, False) | np.append(False, same)
        row, start = found["row"].to_numpy()[again], found["start"].to_numpy()[again]
        new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-1) != 1))
        ends = np.append(new[1:], len(row)) - 1 if len(row) else new
        own = part.iloc[row[new]]
        return pd.DataFrame({"doc_id": own["doc_id"].to_numpy(), "copy": own["copy"].to_numpy(),
                             "lo": start[new], "hi": start[ends] + span})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            open_anchor = held["anchor"] == held["anchor"].iloc[-1]
            if not open_anchor.all():
                yield compare(held[~open_anchor])
                held = held[open_anchor]
        if held is not None:
            yield compare(held)

    return edges.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        run, "doc_id long, copy long, lo int, hi int")


def _repeated_far(edges: DataFrame, span: int) -> DataFrame:
    """The same for anchors with so many phrases that their strings are dealt out one by one."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _strings(batch, span)
            own = batch.iloc[found.pop("row")]
            yield found.assign(doc_id=own["doc_id"].to_numpy(), copy=own["copy"].to_numpy())

    strings = edges.mapInPandas(run, "string long, check long, start int, doc_id long, copy long")
    again = strings.groupBy("string", "check").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (strings.join(stored(again.select("string", "check"), "strings"), ["string", "check"], "left_semi")
                   .select("doc_id", "copy", F.col("start").alias("lo"), (F.col("start") + span).alias("hi")))


def repeated_runs(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """``(doc_id, copy, runs)``: the maximal byte ranges (``lo`` to before ``hi``) that repeated
    strings cover, for documents that have any."""
    every = stored(corpus_phrases(docs, span), "phrases")
    anchors = stored(every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"),
                     "anchors")
    shared = stored(every.join(_lookup(anchors, anchors.count()), "anchor", "left_semi"), "shared")
    contents = stored(shared.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "copy", "first", "last")).alias("one")), "contents")
    copied = contents.where("n > 1").select("anchor", "content")
    whole = (shared.join(_lookup(copied, copied.count()), ["anchor", "content"], "left_semi")
                   .select("doc_id", "copy", F.col("first").alias("lo"), (F.col("last") + span).alias("hi")))

    varied = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents")).where("contents > 1")
    edges = stored(contents.join(varied, "anchor").select("one.*", "anchor", "contents"), "edges")
    data = stored(_edge_data(docs, edges, span), "edge-data")
    partly = _repeated_near(data.where(F.col("contents") <= MAX_TOGETHER), span).unionByName(
        _repeated_far(data.where(F.col("contents") > MAX_TOGETHER), span))
    return stored(_merged(whole.unionByName(partly)), "runs")


def _merged(ranges: DataFrame) -> DataFrame:
    """Overlapping and touching ranges of each document as one."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            merged = []
            for los, his in zip(batch["los"], batch["his"]):
                order = np.argsort(los, kind="stable")
                lo, reach = los[order], np.maximum.accumulate(his[order])
                new = np.flatnonzero(np.append(True, lo[1:] > reach[:-1]))
                merged.append([{"lo": int(a), "hi": int(b)} for a, b in zip(
                    lo[new], reach[np.append(new[1:], len(lo)) - 1])])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "copy": batch["copy"], "runs": merged})

    return (ranges.groupBy("doc_id", "copy")
                  .agg(F.collect_list(F.struct("lo", "hi")).alias("all"))
                  .select("doc_id", "copy", F.col("all.lo").alias("los"), F.col("all.hi").alias("his"))
                  .mapInPandas(run, "doc_id long, copy long, runs array<struct<lo:int,hi:int>>"))


def _without_runs(data: Column, runs: Column) -> Column:
    """The bytes of ``data`` outside ``runs``, joined."""
    ends = F.concat(F.array(F.lit(0)), F.transform(runs, lambda r: r["hi"]))
    starts = F.concat(F.transform(runs, lambda r: r["lo"]), F.array(F.length(data)))
    pieces = F.zip_with(ends, starts, lambda a, b: F.substring(data, a + 1, b - a))
    # Bytes read as Latin-1 can be joined all at once, and come back unchanged.
    return F.encode(F.array_join(F.transform(pieces, lambda p: F.decode(p, "ISO-8859-1")), ""), "ISO-8859-1")


def remove_repeated_text(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """``(doc_id, n_bytes, runs, kept)`` for every row of ``docs``: the size of its text in UTF-8,
    the removed byte ranges and the bytes that stay.

    A null text counts as empty; texts shorter than ``span`` bytes lose nothing. A repeated row
    is another occurrence of its text, so both lose everything from ``span`` bytes up. Bytes
    are cut wherever a string ends, also within a character. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    runs = repeated_runs(docs, span)
    n_runs = runs.agg(F.sum(F.size("runs"))).first()[0] or 0
    kept = F.when(F.col("runs").isNull(), F.col("data")).otherwise(
        _without_runs(F.col("data"), F.col("runs")))
    keyed = _keyed(docs, F.col("doc_id").alias("given_id"))
    return keyed.join(_lookup(runs, n_runs), ["doc_id", "copy"], "left").select(
        F.col("given_id").alias("doc_id"), F.length("data").cast("long").alias("n_bytes"),
        F.coalesce("runs", F.array().cast("array<struct<lo:int,hi:int>>")).alias("runs"), kept.alias("kept"))
