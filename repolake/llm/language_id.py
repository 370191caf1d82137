"""Language identification by words first, then by ever shorter character n-grams.

A model holds, per language, the log frequency of words and of character n-grams. A known word
scores by its own frequencies. An unseen word backs off to its longest n-grams that the model
knows; only when none of a length is known does the next shorter length count.

The model is fitted on a bounded sample of labelled documents and keeps a bounded number of each
language's words and n-grams, so it fits every executor whatever the size of the corpus. Every document
is scored on its whole text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolake.llm.text import text_or_empty
from repolake.operators.lookup import bounded_lookup, materialize

# Labelled documents per language that the model learns from, and what it keeps of each language.
SAMPLE_PER_LANGUAGE = 1000
SAMPLE_PARTS = 64
MAX_WORDS = 50_000
MAX_GRAMS = 100_000
LONGEST_GRAM = 5
UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
# Tokens whose scores a task remembers before it starts afresh.
MAX_REMEMBERED = 300_000


@dataclass
class Model:
    """Languages, their log priors, and log frequencies per language of words and n-grams."""

    languages: list[str]
    prior: list[float] = field(default_factory=list)
    words: dict[str, list[float]] = field(default_factory=dict)
    grams: dict[str, list[float]] = field(default_factory=dict)

    def word_scores(self, word: str) -> list[float]:
        """Log frequency of one lower-case word in each language."""
        known = self.words.get(word)
        if known is not None:
            return known
        marked = f" {word} "
        for n in range(LONGEST_GRAM, 0, -1):
            found = [self.grams[g] for i in range(len(marked) - n + 1)
                     if (g := marked[i:i + n]) in self.grams and g != " "]
            if found:
                return [sum(scores) / len(found) for scores in zip(*found)]
        return [0.0] * len(self.languages)


class _TokenScores(dict):
    """Row of ``table`` that holds each token's scores, worked out when first asked for."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model
        self.table = np.zeros((1024, len(model.languages)))

    def __missing__(self, token: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.vstack([self.table, np.zeros_like(self.table)])
        words = [self.model.word_scores(w) for w in LETTERS.findall(token.lower())]
        self.table[row] = words[0] if len(words) == 1 else [sum(s) for s in zip(*words)] or 0.0
        self[token] = row
        return row


def _table(counts: pd.DataFrame, languages: list[str], totals: dict) -> dict[str, list[float]]:
    """Log frequencies with add-one smoothing, from rows (item, lang, n)."""
    wide = counts.pivot_table(index="item", columns="lang", values="n", aggfunc="sum", fill_value=0)
    wide = wide.reindex(columns=languages, fill_value=0)
    logs = np.log(wide.to_numpy() + 1.0) - np.log([totals.get(x, 0) + len(wide) for x in languages])
    return dict(zip(wide.index, logs.tolist()))


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Rows (item, lang, n) of items that are among the ``most`` frequent of any language."""
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "item")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
    return counts.join(top.select("item").distinct(), "item", "left_semi")


def fit(docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE, max_words: int = MAX_WORDS,
        max_grams: int = MAX_GRAMS) -> Model:
    """Learn from rows with text and lang; rows where either is null are left out.

    Each language contributes the ``sample_per_language`` distinct texts with the lowest hashes.
    """
    labelled = docs.select("lang", "text", F.xxhash64("text").alias("hash")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    lowest = labelled.select("lang", "hash", F.pmod("hash", F.lit(SAMPLE_PARTS)).alias("part")).distinct()
    for keys in (["lang", "part"], ["lang"]):  # in parts first, so that no task reads much of a language
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))
        lowest = lowest.withColumn("n", place).where(F.col("n") <= sample_per_language).drop("n")
    chosen = materialize(lowest.select("lang", "hash"))
    sample = (labelled.join(bounded_lookup(chosen), ["lang", "hash"], "left_semi")
                      .dropDuplicates(["lang", "hash"]))
    words = materialize(
        sample.select("lang", F.explode(F.split(F.lower("text"), "[^\\p{L}]+")).alias("item"))
              .where("item != ''").groupBy("lang", "item").agg(F.count(F.lit(1)).alias("n")))
    marked = F.concat(F.lit(" "), "item", F.lit(" "))
    grams = words.select("lang", "n", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.lit(LONGEST_GRAM)), lambda size: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(marked) - size + 1, F.lit(1))),
            lambda at: F.substring(marked, at, size))))).alias("item"))
    grams = grams.groupBy("lang", "item").agg(F.sum("n").alias("n"))
    priors = {r["lang"]: r["n"] for r in chosen.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(priors)
    if not languages:
        return Model([])
    totals = {r["lang"]: r["n"] for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    return Model(languages, [math.log(priors[x] / sum(priors.values())) for x in languages],
                 _table(_most_frequent(words, max_words).toPandas(), languages, totals),
                 _table(_most_frequent(grams, max_grams).toPandas(), languages, totals))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``.

    The score is the posterior probability of the predicted language. Texts that are null or
    have no letter, and all texts when nothing was learned, are ``und`` with score 0. Repeated
    rows stay; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scores = _TokenScores(model)
        for batch in batches:
            found = []
            for text in (value.as_py() for value in batch["text"]):
                if not model.languages or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0))
                    continue
                if len(scores) > MAX_REMEMBERED:
                    scores = _TokenScores(model)
                rows = list(map(scores.__getitem__, text.split()))
                total = scores.table[rows].sum(axis=0) + model.prior
                likely = np.exp(total - total.max())
                best = int(likely.argmax())
                found.append((model.languages[best], float(likely[best] / likely.sum())))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
