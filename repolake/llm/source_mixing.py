"""Mixing sources to target weights by repeating and sampling whole documents.

The mix holds a share of all words. Sources divide it by weight, but none may get more than a
multiple of its own words; what a capped source cannot take is shared among the others by
weight. A source's repetition rate is its target over its size: each of its documents is
taken floor(rate) times, plus once more with probability equal to the fraction, decided by a
hash of its doc_id and the seed, so reruns agree.

Only one row per source is ever gathered; documents meet their source's rate in a size-checked
broadcast join, so a source holding a third of the corpus moves no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolake.llm.text import split_words, text_or_empty
from repolake.operators.lookup import bounded_lookup, materialize

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MAX_REPEATS = 2.0
SEED = 17


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                   share: float = MIX_SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row per source.

    Sources in code-point order, null last, take the weights in turn. With caps sorted by cap
    per unit of weight, a source is capped when an even filling by weight would pass its cap;
    the fill level is the largest one no uncapped source exceeds.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = Window.orderBy("ratio", "rank").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("ratio", "rank").rowsBetween(0, Window.unboundedFollowing)
    turn = (F.col("rank") - 1) % len(weights)
    ranked = (sizes.withColumn("rank", F.row_number().over(by_name))
                   .withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn.cast("int")))
                   .withColumn("cap", max_repeats * F.col("source_size"))
                   .withColumn("ratio", F.col("cap") / F.col("weight")))
    levels = (ranked.withColumn("wanted", share * F.sum("source_size").over(everything))
                    .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                                / F.sum("weight").over(onward)))
    level = F.coalesce(F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything),
                       F.max("ratio").over(everything))
    return levels.select("source", "source_size",
                         F.least("cap", F.col("weight") * level).alias("target"))


def repetitions(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = MIX_SHARE,
                max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """One row per row of ``docs``: ``row`` (its columns), ``size`` (words of its text), its
    source's ``source_size`` and ``target``, and ``copies``, how often the mix takes it.

    A null text has size 0; null sources form one source. Rows with the same doc_id draw the
    same number. An empty table gives an empty result.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id"), F.col("source"),
                        F.size(split_words(text_or_empty())).cast("long").alias("size"))
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = bounded_lookup(source_targets(materialize(sizes), weights, share, max_repeats)
                             .withColumnRenamed("source", "target_source"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(2 ** 53))
    return (keyed.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
                 .withColumn("rate", rate)
                 .select("row", "size", "source_size", "target",
                         (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long"))
                         .alias("copies")))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`repetitions` says."""
    return (repetitions(docs, **options).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .select("row.*"))
