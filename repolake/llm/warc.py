"""Writing web pages as WARC 1.0 archives, and reading archives back in parallel.

Writing. Each page becomes one record holding its HTTP response. Of pages with equal payloads
only the one with the largest id is stored as a response; the others are revisit records, which
keep the HTTP header and refer to it. Archives are written by Spark's own text writer, so they
can go to any store it reaches and survive lost executors.

Reading. Files are split anywhere, and a record may only start at the version line
``WARC/1.0``, but payloads can hold that line too. Every task therefore notes each place that
looks like a record together with the place where that record would end. Starting from each
file's first byte, following these links reaches the true records and no others; tasks follow
the links within their split, a chain is cut where one of another split arrives, and pointer
jumping across splits doubles the distance with every round. What looks like a record inside a payload is never reached, and becomes payload
again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolake.lake import ensure_checkpoint_dir
from repolake.llm.tables import stored
from repolake.operators.lookup import bounded_lookup

VERSION = "WARC/1.0\r\n"
END = "\r\n\r\n"
# Bytes of records that a task hands on at once.
PARSED_BYTES = 8 << 20
MAGIC, BLANK = VERSION.encode(), END.encode()
RECORD_COLUMNS = ("record_id string, record_type string, refers_to string, target_uri string, "
                  "payload_digest string, payload_bytes long, payload binary")


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1 of binary or string ``data``: 160 bits in groups of 20."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value. Line breaks in the value become blanks."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.translate(value, "\r\n", "  "), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0,
                   captured_at: dt.datetime | None = None) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) as archives in folder ``path``.

    Payloads of at least ``min_revisit_bytes`` bytes are stored once. A null html is an empty
    payload, and a null url leaves the target out.
    """
    captured = (captured_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"),
                         base32_sha1(html).alias("digest"))
    stored_once = bounded_lookup(
        keyed.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
             .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("digest", "response"))
    again = F.coalesce((F.col("response") != F.col("page_id")) & (F.col("size") >= min_revisit_bytes), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(END))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    page = lambda name: F.concat(F.lit("<urn:page:"), F.col(name).cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(VERSION), _header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _header("WARC-Record-ID", page("page_id")), _header("WARC-Date", F.lit(captured)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", F.when(again, page("response"))),
        _header("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit(END), F.col("block"))
    (keyed.join(stored_once, "digest", "left").withColumn("block", block)
          .select(record.alias("value")).write.option("lineSep", END).text(path))


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    lines = (line.split(b":", 1) for line in head.split(b"\r\n") if b":" in line)
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, value in lines}


def _length(chunk: bytes) -> int | None:
    """Bytes from the version line to the end of the record that ``chunk`` may begin."""
    head, blank, _ = chunk.partition(BLANK)
    size = _fields(head).get("content-length", "") if blank else ""
    return len(MAGIC) + len(head) + len(BLANK) + int(size) + len(BLANK) if size.isdecimal() else None


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """What lies between version lines, as ``(file, split, chunk)``, in order within a split."""
    return (spark.read.option("lineSep", VERSION).text(path)
                 .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                         F.col("value").cast("binary").alias("chunk")))


def _placed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, int, int, bytes]]:
    """Chunks with the place of their version line, counted from the split's first chunk."""
    key, at = None, 0
    for batch in batches:
        for file, split, chunk in batch.itertuples(index=False):
            if (file, split) != key:
                key, at = (file, split), 0
            yield file, split, at - len(MAGIC), chunk
            at += len(chunk) + len(MAGIC)


def _links(chunks: DataFrame) -> DataFrame:
    """``(file, split, at, head, next, size)``: where each chunk lies, the first record of the
    chain it continues within its split, and where its record would end."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, heads, rows = None, {}, []
        for file, split, at, chunk in _placed(batches):
            if (file, split) != key:
                key, heads = (file, split), {}
            length, head = _length(chunk), heads.pop(at, None)
            head = at if head is None else head
            if length is not None:  # where two chains meet, a new one starts
                heads[at + length] = None if at + length in heads else head
            rows.append((file, split, at, head, None if length is None else at + length, len(chunk) + len(MAGIC)))
            if len(rows) == 10_000:
                yield pd.DataFrame(rows, columns=columns).astype({"next": "Int64"})
                rows = []
        yield pd.DataFrame(rows, columns=columns).astype({"next": "Int64"})

    columns = ["file", "split", "at", "head", "next", "size"]
    return chunks.mapInPandas(run, "file string, split long, at long, head long, next long, size long")


def _cut(placed: DataFrame) -> DataFrame:
    """``placed`` with a new chain wherever another split's chain arrives inside one.

    A payload may end in what looks like a record and ends with the true one. If the true record
    began in an earlier split, the next record is filed under the look-alike's chain.
    """
    ends = bounded_lookup(placed.groupBy("file", "chain").agg(F.max("next").alias("start"))
                                .where("start IS NOT NULL").select("file", "start").distinct())
    cuts = bounded_lookup(placed.where("next IS NOT NULL AND start != chain")
                                .join(ends, ["file", "start"], "left_semi")
                                .select("file", "start", F.col("start").alias("cut")))
    if cuts.isEmpty():
        return placed
    last_cut = F.last("cut", ignorenulls=True).over(Window.partitionBy("file", "chain").orderBy("start"))
    return (placed.join(cuts, ["file", "start"], "left")
                  .withColumn("chain", F.coalesce(last_cut, "chain")).drop("cut"))


def _reached(chains: DataFrame) -> DataFrame:
    """``(file, start)`` of the chains that lead on from a file's first byte, by pointer jumping.

    ``chains`` has the place where each chain starts and the place it leads to.
    """
    ensure_checkpoint_dir(chains.sparkSession)
    state = chains.select("file", "start", F.col("next").alias("jump"),
                          (F.col("start") == 0).alias("reached")).checkpoint(eager=True)
    before, known = -1, state.where("reached").count()
    while known > before:
        ahead = state.select("file", F.col("start").alias("jump"), F.col("jump").alias("beyond"))
        steps = state.join(ahead, ["file", "jump"])
        state = (state.select("file", "start", F.lit(None).cast("long").alias("jump"), "reached")
                      .unionByName(steps.select("file", "start", F.col("beyond").alias("jump"), "reached"))
                      .unionByName(steps.where("reached").select(
                          "file", F.col("jump").alias("start"), F.lit(None).cast("long").alias("jump"), "reached"))
                      .groupBy("file", "start").agg(F.max("jump").alias("jump"), F.max("reached").alias("reached"))
                      .checkpoint(eager=True))
        before, known = known, state.where("reached").count()
    return state.where("reached").select("file", "start")


def _parsed(record: bytes) -> tuple:
    """The columns of one record, given what follows its version line."""
    head, _, rest = record.partition(BLANK)
    fields = _fields(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(BLANK)
    size = _fields(http).get("content-length", "")
    return (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-refers-to"),
            fields.get("warc-target-uri"), fields.get("warc-payload-digest"),
            int(size) if size.isdecimal() else len(payload), payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the uncompressed archives in folder ``path``, one row each.

    Records hold HTTP responses; ``payload`` is the body, empty for revisits, and
    ``payload_bytes`` the body's length by the HTTP header.
    """
    chunks = _chunks(spark, path)
    links = stored(_links(chunks), "links")
    sizes = links.groupBy("file", "split").agg(F.sum("size").alias("size"))
    base = bounded_lookup(sizes.select("file", "split", F.coalesce(F.sum("size").over(
        Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("base")))
    # The text before a file's first version line is a chunk of its own, at -len(MAGIC).
    placed = _cut(links.join(base, ["file", "split"]).withColumns({
        "start": F.col("base") + F.col("at"), "chain": F.col("base") + F.col("head"),
        "next": F.col("base") + F.col("next")}))
    chains = placed.groupBy("file", F.col("chain").alias("start")).agg(F.max("next").alias("next")).where(
        F.col("next").isNotNull())
    reached = bounded_lookup(_reached(chains).withColumnRenamed("start", "chain"))
    true_start = F.when(F.col("true"), F.col("start"))
    owned = (placed.join(reached.withColumn("true", F.lit(True)), ["file", "chain"], "left")
                   .withColumn("owner", F.last(true_start, ignorenulls=True).over(
                       Window.partitionBy("file").orderBy("start")))
                   .select("file", "split", "at", "start", "owner"))
    inner = owned.where("owner IS NULL OR owner != start")
    split_records = owned.join(inner.select("file", "owner").distinct(), ["file", "owner"], "left_semi")
    parts = bounded_lookup(split_records.select("file", "split", "at", "start", "owner"))
    apart = bounded_lookup(inner.where("owner IS NULL").select("file", "split", "at")
                                .unionByName(parts.select("file", "split", "at")))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for file, split, at, chunk in _placed(batches):
            if _length(chunk) is not None:
                rows.append((file, split, at, *_parsed(chunk)))
                held += len(chunk)
            if held > PARSED_BYTES:
                yield pd.DataFrame(rows, columns=["file", "split", "at", *names])
                rows, held = [], 0
        yield pd.DataFrame(rows, columns=["file", "split", "at", *names])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in _placed(batches):
            yield pd.DataFrame([found], columns=["file", "split", "at", "chunk"])

    def parse_joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([_parsed(MAGIC.join(chunks)) for chunks in batch["chunks"]], columns=names)

    names = [column.split()[0] for column in RECORD_COLUMNS.split(", ")]
    records = (chunks.mapInPandas(parse, f"file string, split long, at long, {RECORD_COLUMNS}")
                     .join(apart, ["file", "split", "at"], "left_anti").select(names))
    if parts.isEmpty():
        return records
    joined = (chunks.mapInPandas(place, "file string, split long, at long, chunk binary")
                    .join(parts, ["file", "split", "at"]).groupBy("file", "owner")
                    .agg(F.sort_array(F.collect_list(F.struct("start", "chunk"))).alias("all"))
                    .select(F.col("all.chunk").alias("chunks")))
    return records.unionByName(joined.mapInPandas(parse_joined, RECORD_COLUMNS))
