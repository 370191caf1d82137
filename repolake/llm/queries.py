"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolake.lake import Lake
from repolake.llm import (
    byte_pairs, exact_dedup, language_id, license_scan, line_dedup, packing, phrases, quality_rules,
    repeated_text, simhash_dedup, source_mixing, warc,
)
from repolake.sources.tables import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return quality_rules.apply_quality_rules(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the boilerplate lines that spread over many sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_widespread_lines(docs).select(
        "row.doc_id", "row.source", "n_lines", "n_removed", F.col("clean_text").alias("text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return source_mixing.repetitions(docs).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses found in the documents."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return simhash_dedup.near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every document, texts compared without white space."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_dedup.exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model fitted on three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit(docs.where(~held_out))
    return language_id.predict(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["hi"] - r["lo"])
    return repeated_text.remove_repeated_text(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("runs").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4096 tokens."""
    return packed(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def packed(docs: DataFrame) -> DataFrame:
    """Documents packed with the tokenizer ``word_bpe_49k.json`` of folder ``$TOKENIZER_DIR``;
    each piece's tokens are told by their CRC-32."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, tokenizer)
    return packing.pack_pieces(pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from WARC archives written to a fresh folder."""
    folder = Lake.fresh(spark, "warc").root
    warc.write_archives(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), folder)
    page = lambda name: F.regexp_extract(name, "<urn:page:(-?\\d+)>", 1).cast("long")
    response = F.col("record_type") == "response"
    return warc.read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.when(response, warc.base32_sha1(F.col("payload")))
         .otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", F.when(~response, page("refers_to")).alias("refers_to"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as byte-pair tokens (``byte_bpe_50k.json`` of folder ``$TOKENIZER_DIR``) and
    decoded from them, both told by their SHA-256."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_pairs.decode(byte_pairs.encode(docs, tokenizer), tokenizer).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's strongest phrases."""
    return phrases.collocations(read_table(spark, data_dir, "documents").select("lang", "text"))
