"""Archives written and read back; pages are made up to look like records inside."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from repolake.llm import warc

RECORD = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
TRAPS = [None, "", "plain", "WARC/1.0\r\n", "x WARC/1.0\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n" * 3,
         RECORD.format(3, "abc"), RECORD.format(100_000, "too long"), "\r\n\r\nWARC/1.0\r\n\r\n\r\n",
         RECORD.format(9, "to the end"), "é\U0001f600\n" * 500, "long " * 40_000, "WARC/1.0\r\nContent-Length: x\r\n\r\n"]


@pytest.mark.parametrize("split_bytes", ["128m", "3000b"])
def test_every_page_comes_back(spark, tmp_path, split_bytes):
    rows = [(i, None if i % 7 == 0 else f"http://host/{i}\r\nX: y", TRAPS[i % len(TRAPS)] if i % 3 else f"page {i}")
            for i in range(300)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        warc.write_archives(pages.repartition(3), f"{tmp_path}/archive", min_revisit_bytes=3)
        got = warc.read_archives(spark, f"{tmp_path}/archive").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    last = {}
    for i, _, html in rows:
        last[html or ""] = max(i, last.get(html or "", -1))
    assert len(got) == len(rows)
    by_id = {r.record_id: r for r in got}
    for i, url, html in rows:
        r, data = by_id[f"<urn:page:{i}>"], (html or "").encode()
        assert r.payload_bytes == len(data)
        assert r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.target_uri == (url and url.replace("\r\n", "  "))
        if len(data) < 3 or last[html or ""] == i:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("revisit", f"<urn:page:{last[html]}>", b"")


def test_look_alike_that_ends_with_its_record_in_a_later_split(spark, tmp_path):
    # Made-up pages: a saved record without its last blank lines, behind more than a split of text.
    saved = "long " * 1000 + RECORD.format(700, "a" * 700).rstrip()
    rows = [(i, f"http://host/{i}", f"{i} {saved}" if i % 4 == 1 else f"page {i}") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000b")
    try:
        warc.write_archives(pages.coalesce(1), f"{tmp_path}/archive")
        got = warc.read_archives(spark, f"{tmp_path}/archive").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.target_uri, bytes(r.payload).decode()) for r in got) == sorted(r[1:] for r in rows)


def test_no_pages_and_files_that_are_no_archives(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(none, f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "file").write_text("something else\n" + RECORD.format(3, "abc"), newline="")
    assert warc.read_archives(spark, f"{tmp_path}/other").count() == 0


def test_base32_digest(spark):
    values = [b"", b"a", b"\x00\xff" * 100]
    df = spark.createDataFrame([(bytearray(v),) for v in values], "v binary").select(warc.base32_sha1(F.col("v")))
    assert [r[0] for r in df.collect()] == [base64.b32encode(hashlib.sha1(v).digest()).decode() for v in values]
