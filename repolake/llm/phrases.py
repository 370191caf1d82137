"""Phrases of a corpus whose words occur together more often than apart, per language.

Frequent phrases are mined as Toivonen proposed. A sample of the documents, mined with a lowered
limit, proposes phrases. A full pass then counts the proposed phrases and their negative border:
every word that is not proposed, and every such phrase whose two longest parts (without its last
word, without its first) are. If one of the border turns out frequent, phrases that contain it were
not counted; a further pass counts it and those, so the result does not depend on the sample.

Most of what is counted belongs to the border and is rare, so border phrases are counted under
hashes, no longer than it takes to tell most of them apart, as their random bytes fill the shuffle.
Two that share a hash can only look too frequent; what looks frequent is counted exactly, by its
words, in the next pass.

The proposed phrases reach the tasks as a bitmap, which grows with their number up to a fixed size.
What it lets through by mistake is counted too, which costs time but changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolake.llm.tables import stored
from repolake.llm.text import text_groups, text_or_empty

MAX_WORDS = 5
LEAST_COUNT = 100
TOP_PHRASES = 2000
# One stretch of text in so many is sampled. Phrases with half of the limit's share there are
# proposed; the lower that is, the longer the border, and the higher, the more is left to a second pass.
SAMPLE_ONE_IN = 8
SAMPLE_SLACK = 0.5
# Bits of the filter of proposed phrases for each phrase, and at most (32 MB); powers of two.
BITS_PER_PHRASE = 32
MAX_FILTER_BITS = 1 << 28
COUNTED_CHARACTERS = 4_000_000
# Bits of a phrase's hash: a trillion values, where a terabyte of text has some billions of phrases.
KEY_BITS = 40

# Punctuation and line ends, which no phrase crosses, become line feeds; tabs become spaces.
_CUTS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = pa.schema([("key", pa.int64()), ("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys a filter holds."""
    at = keys & np.uint64(len(bits) * 64 - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _tally(keys: np.ndarray) -> tuple[list, list, list, np.ndarray]:
    """Rows of phrases counted under their keys only."""
    keys, n = np.unique(keys, return_counts=True)
    return keys.view(np.int64), [None] * len(keys), [None] * len(keys), n


def _distinct(word: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct phrase among those of ``size`` words that begin at ``places``, and
    how many of ``places`` have it. ``word`` numbers the words."""
    codes = pd.factorize(word[places])[0]
    for step in range(1, size):  # numbers of shorter phrases and of words have 31 bits each
        codes = pd.factorize(codes << 32 | word[places + step])[0]
    n = np.bincount(codes)
    place = np.empty(len(n), np.int64)
    place[codes] = places
    return place, n


def _phrase_counts(lang: str, texts: list[str], now: np.ndarray, before: np.ndarray | None, exact: bool,
                   max_words: int) -> Iterator[tuple]:
    """Rows of :data:`_COUNTS` for the phrases that ``now`` proposes and their border, without what
    a pass with ``before`` has counted.

    Proposed phrases are listed by their words if ``exact``, else left out. Then a pass after the
    first lists any that contain a newly proposed one too, so no border is left to look at. The
    first, which has no ``before``, also gives the number of all words as the count of the empty phrase.
    """
    joined = "\n".join(texts).encode("utf-8", "surrogatepass").lower()
    tokens = list(filter(None, joined.translate(_CUTS).replace(b"\n", b" \n ").split(b" ")))
    if not tokens:
        return
    word, words = pd.factorize(np.array(tokens, object))
    word = word.astype(np.int32)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    one_piece = (words != b"\n")[word]
    inside = one_piece  # where phrases of the size at hand lie within one piece
    own = np.uint64(xxhash.xxh64_intdigest(lang))
    if before is None and exact:
        yield [0], [lang], [""], [int(inside.sum())]

    polynomial, fits, fitted = hashes[word], inside, inside if before is not None else ~inside
    for size in range(1, max_words + 1):
        if size > 1:
            polynomial = polynomial[:-1] * _MIX + hashes[word[size - 1:]]
            inside = inside[:-1] & one_piece[size - 1:]
            fits, fitted = inside & known[:-1] & known[1:], inside & counted[:-1] & counted[1:]
        keys = (polynomial ^ own) * _MIX
        keys = (keys ^ keys >> np.uint64(32)) & np.uint64((1 << KEY_BITS) - 1)
        # Phrases with proposed parts are looked at; those of them that are proposed are known.
        known = _passes(now, keys)
        if exact and before is not None and size > 1:
            known |= fresh[:-1] | fresh[1:]
        known &= fits
        counted = fitted & _passes(before, keys) if before is not None else np.zeros(len(keys), bool)
        fresh = known & ~counted
        border = fits & ~known & ~fitted if before is not None else fits & ~known
        if border.any():
            yield _tally(keys[border])
        places = np.flatnonzero(fresh) if exact else np.zeros(0, np.int64)
        if len(places):
            places, n = _distinct(word, places, size)
            phrases = [b" ".join(tokens[i:i + size]).decode("utf-8", "replace") for i in places.tolist()]
            yield [0] * len(phrases), [lang] * len(phrases), phrases, n
        if not known.any():
            return


def _count(docs: DataFrame, now: Broadcast, before: Broadcast | None, exact: bool, max_words: int,
           least: int) -> DataFrame:
    """One pass over ``(lang, text)``: what it counts ``least`` times or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                for group in text_groups(texts, COUNTED_CHARACTERS):
                    for rows in _phrase_counts(lang, group, now.value, before.value if before else None, exact, max_words):
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, _COUNTS.types)], schema=_COUNTS)

    return (docs.mapInArrow(run, "key long, lang string, phrase string, n long").groupBy("key", "lang", "phrase")
                .agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == "")))


def _with_keys(bits: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """The filter ``bits`` with the keys of ``phrases`` added.

    A filter twice as large that repeats ``bits`` holds the same keys, so it can grow first.
    """
    wanted = min(MAX_FILTER_BITS, BITS_PER_PHRASE * phrases.count())
    while len(bits) * 64 < wanted:
        bits = np.tile(bits, 2)
    at = F.col("key").bitwiseAND(F.lit(len(bits) * 64 - 1))
    cells = (phrases.select(F.shiftright(at, 6).alias("cell"), at.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
                    .groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow())
    merged = bits.copy()
    merged[cells["cell"].to_numpy()] |= cells["bits"].to_numpy().view(np.uint64)
    return merged


def _mine(docs: DataFrame, least: int, max_words: int, bits: np.ndarray, exact: bool) -> tuple[np.ndarray, list[DataFrame]]:
    """Passes over ``docs`` until no phrase of the border is frequent: the filter of all proposed
    phrases then, and the counts taken by words."""
    context, before, found = docs.sparkSession.sparkContext, None, []
    while True:
        now = context.broadcast(bits)
        counted = stored(_count(docs, now, before, exact, max_words, least), "phrase-counts")
        found.append(counted.where(F.col("phrase").isNotNull()).select("lang", "phrase", "n"))
        missed = counted.where(F.col("phrase").isNull())
        if before:
            before.destroy()
        if missed.isEmpty():
            now.destroy()
            return bits, found
        before, bits = now, _with_keys(bits, missed)


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, max_words: int = MAX_WORDS,
                     sample_one_in: int = SAMPLE_ONE_IN) -> DataFrame:
    """``(lang, phrase, n)`` of all phrases of up to ``max_words`` words that occur ``least`` times
    or more in ``docs`` (columns lang and text), and the number of all words as the empty phrase."""
    # Short stretches are drawn, not documents: many a phrase is frequent in a single one, or in its copies.
    pieces = F.regexp_extract_all("text", F.lit("[^.,;:!?\\x0A-\\x0D]{1,400}"), F.lit(0))
    drawn = F.filter(pieces, lambda piece, i: F.pmod(F.xxhash64("row", i), F.lit(sample_one_in)) == 0)
    sample = stored(docs.withColumn("row", F.monotonically_increasing_id())
                        .select("lang", F.array_join(drawn, "\n").alias("text")), "phrase-sample")
    lowered = max(1, int(least / sample_one_in * SAMPLE_SLACK))
    proposed, _ = _mine(sample, lowered, max_words, np.zeros(1024, np.uint64), exact=False)
    return reduce(DataFrame.unionByName, _mine(docs, least, max_words, proposed, exact=True)[1])


def scored(frequent: DataFrame) -> DataFrame:
    """``(lang, phrase, words, a, l, r, n, score)`` of every phrase of several words.

    Cut in two, a phrase with count a whose parts occur l and r times among n words scores
    ``floor(1000 * a * n / (l * r))``. Its weakest cut counts, the first of equal ones.
    """
    part = lambda start, size: F.array_join(F.slice("parts", start, size), " ")
    parts = frequent.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("parts"))
    cuts = (parts.select("*", F.size("parts").alias("words")).where("words > 1")
                 .select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
                 .select("lang", "phrase", "words", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                         part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right")))
    count = lambda phrase, n: frequent.select("lang", F.col("phrase").alias(phrase), F.col("n").alias(n))
    both = (cuts.join(count("left", "l"), ["lang", "left"]).join(count("right", "r"), ["lang", "right"])
                .join(count("none", "total").where("none = ''"), "lang"))
    exact = lambda name: f"CAST({name} AS DECIMAL(16, 0))"
    score = F.expr(f"(1000BD * {exact('a')} * {exact('total')}) div ({exact('l')} * {exact('r')})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r", "total"))
    return (both.groupBy("lang", "phrase", "words", "a").agg(weakest.alias("cut"))
                .select("lang", "phrase", "words", "a", "cut.l", "cut.r", F.col("cut.total").alias("n"), "cut.score"))


def _not_inside_longer(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases without those that a longer one contains and matches in count."""
    words = F.split("phrase", " ")
    inner = (phrases.where("words > 2")
             .select("lang", "a", "words", words.alias("parts"),
                     F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
             .select("lang", "a", "parts", "size", F.explode(F.expr("sequence(1, words - size + 1)")).alias("start"))
             .select("lang", "a", F.array_join(F.slice("parts", F.col("start"), F.col("size")), " ").alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    return (phrases.join(inner, ["lang", "phrase"], "left")
                   .where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))).drop("longer"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, max_words: int = MAX_WORDS,
                 top: int = TOP_PHRASES, percent: int = 100, sample_one_in: int = SAMPLE_ONE_IN) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases by score.

    Words are runs of characters other than space and tab, with A-Z in lower case; phrases of 2
    to ``max_words`` words lie between punctuation and line ends and occur ``least`` times or
    more. One that lies inside a longer phrase with ``percent`` or more of its count is left out.
    For the score see :func:`scored`; ties go to the more frequent phrase, then in byte order. A
    null text has no words and a null language is ``und``. Repeated rows count each time; an
    empty table gives an empty result.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    phrases = stored(scored(frequent_phrases(texts, least, max_words, sample_one_in)), "phrases")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (_not_inside_longer(phrases, percent).withColumn("rank", F.row_number().over(best).cast("long"))
            .where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
