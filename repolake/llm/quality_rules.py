"""Document quality rules, and rejection of documents made of their host's repeated lines.

Two layers decide whether a document is kept. Statistics of its own text reject very short
and very repetitive documents. Then lines are counted across documents: normalised lines are
hashed, the distinct texts of each host that hold them are counted, lines in more than a
share of the host's texts are removed, and a document of which too little is left is
rejected.

Exact copies count as one text, so a copied document does not turn its own lines into
boilerplate, and a frequent line stays in the host's lowest-numbered document that holds it,
so what many documents share is kept once.

All work is column expressions. A line must occur in a share of a host's texts to count as
frequent, so a host has at most (lines per text / share) frequent lines, whatever its size:
they travel as one short array per host, and documents are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolake.llm.text import bind, has_word, line_key, split_words, text_or_empty
from repolake.operators.lookup import bounded_lookup

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line is boilerplate of its host when it is in more texts than both of these.
MIN_LINE_TEXTS = 20
MAX_LINE_SHARE = 0.02
# A document is depleted when less than this share of its characters is left.
MIN_TEXT_LEFT = 0.3
# Most hosts whose line lists are broadcast; beyond it the join shuffles by host.
MAX_BROADCAST_HOSTS = 10_000


def repeated_words(words: Column) -> Column:
    """Number of words that lie in three-word windows found twice or more in ``words``.

    Windows are compared by 64-bit hash: sorted, equal ones are neighbours.
    """
    def covered(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))
        return bind(F.transform(starts, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))),
                    lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0)
                                    .otherwise(in_repeats(hashes)))

    def in_repeats(hashes: Column) -> Column:
        return bind(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
                    count_repeats)

    def count_repeats(s: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        again = F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(
            again, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    return bind(words, covered)


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line of the text."""
    return bind(F.filter(F.split(text, "\n"), has_word),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def text_statistics(text: Column) -> dict[str, Column]:
    """Per-document statistics as named columns; ``text`` must not be null."""
    words = split_words(text)
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": repeated_lines(text).cast("long"),
        "n_repeat_words": repeated_words(words).cast("long"),
    }


def frequent_lines(docs: DataFrame, max_share: float = MAX_LINE_SHARE,
                   min_texts: int = MIN_LINE_TEXTS) -> DataFrame:
    """``(line_host, frequent, holders)`` for hosts with boilerplate: the hashes of its frequent
    lines and, in the same order, the lowest doc_id that has each. ``docs`` has doc_id, host and
    text (not null)."""
    texts = docs.select("host", "doc_id", F.xxhash64("text").alias("copy"), F.explode(F.array_distinct(
        F.transform(F.filter(F.split("text", "\n"), has_word), line_key))).alias("line"))
    counts = (texts.groupBy("host", "line", "copy").agg(F.min("doc_id").alias("first"))
                   .groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("first"))
                   .where(F.col("n") > min_texts))
    sizes = (docs.select("host", F.xxhash64("text").alias("copy")).distinct()
                 .groupBy("host").agg(F.count(F.lit(1)).alias("texts")))
    return (counts.join(sizes, counts["host"].eqNullSafe(sizes["host"]))
                  .where(F.col("n") > max_share * F.col("texts"))
                  .groupBy(counts["host"].alias("line_host"))
                  .agg(F.collect_list(F.struct("line", "first")).alias("lines"))
                  .select("line_host", F.col("lines.line").alias("frequent"),
                          F.col("lines.first").alias("holders")))


def apply_quality_rules(docs: DataFrame, host: str = "source", max_share: float = MAX_LINE_SHARE,
                        min_texts: int = MIN_LINE_TEXTS) -> DataFrame:
    """One row per row of ``docs``: ``row`` (its columns), the text statistics, ``base_failed``,
    ``clean_text`` (the text without its host's frequent lines, or the whole text of a document
    kept for holding them) and ``kept``.

    A null text is read as empty and fails; null hosts form one host. Repeated rows get the
    same verdict; an empty table gives an empty result.
    """
    text = text_or_empty()
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id"), F.col(host).alias("host"),
                        text.alias("text"))
    boilerplate = bounded_lookup(
        frequent_lines(keyed.select("doc_id", "host", "text"), max_share, min_texts),
        MAX_BROADCAST_HOSTS)

    def left(also_held: bool) -> Column:
        """The text without frequent lines, or with those that this document is to keep."""
        def stays(line: Column) -> Column:
            return bind(F.array_position("frequent", line_key(line)), lambda at: (at == 0) | (
                F.lit(also_held) & (F.get(F.col("holders"), at.cast("int") - 1) == F.col("doc_id"))))
        return F.array_join(F.filter(F.split("text", "\n"), stays), "\n")

    enough = MIN_TEXT_LEFT * F.length("text")
    plain = F.when(F.col("frequent").isNull(), F.col("text")).otherwise(left(also_held=False))
    measured = (keyed.join(boilerplate, F.col("host").eqNullSafe(F.col("line_host")), "left")
                     .withColumn("plain", plain)
                     .withColumn("depleted", F.length("plain") < enough)
                     .withColumn("holder", F.when(F.col("depleted"), F.length(left(also_held=True)) >= enough)
                                            .otherwise(False))
                     .select("row", *[c.alias(n) for n, c in text_statistics(F.col("text")).items()],
                             F.when(F.col("holder"), F.col("text")).otherwise(F.col("plain")).alias("clean_text"),
                             (~F.col("depleted") | F.col("holder")).alias("enough_left")))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (measured.withColumn("base_failed", failed)
                    .withColumn("kept", ~F.col("base_failed") & F.col("enough_left")).drop("enough_left"))


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The kept rows of ``docs`` with their clean texts; ``n_chars``, where there is one, follows."""
    kept = apply_quality_rules(docs, **options).where("kept")
    row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType))
    return kept.select(row.alias("row")).select("row.*")
