"""License scan: runs of words compared with license templates by the Dice coefficient of word pairs.

A license may be a whole file, some paragraphs of a page or a few words within a line. Texts that
lack the rarest pairs of every template cannot match and are left out first. In the others these
runs are compared with each template that shares enough pairs:

- the whole text, every paragraph and every line;
- for templates of at most ``NOTICE_PAIRS`` pairs, every run up to half as long again as the
  template that starts and ends with pairs of it;
- for longer ones, runs that start where a pair lies at its own place in the template: one as long
  as the template, and ones that end with the last of its rare pairs, so that licenses with words
  added or left out are found too.

Where runs overlap, the best match counts, so a text is not also taken for a license of nearly the
same wording, nor for the notices that a license quotes.

Covered are the full texts of Apache-2.0, Artistic-1.0-Perl, BSD-2-Clause, BSD-3-Clause, BSL-1.0,
CC-BY-SA-4.0, CC0-1.0, GPL-1.0 to 3.0, ISC, LGPL-2.0 to 3.0, MIT, MPL-1.1, MPL-2.0, NCSA, OFL-1.1
and Unlicense, and the usual notices of Apache-2.0, BSD, CC0, the six CC-BY-4.0 licenses, GPL, LGPL,
AGPL-3.0, MIT and MPL-2.0. The full texts of AGPL-3.0 and of the CC-BY-4.0 licenses other than
CC-BY-SA-4.0 are not, and may be taken for GPL-3.0 and CC-BY-SA-4.0, whose wording they share.
"""

from __future__ import annotations

import json
import pkgutil
import string
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolake.llm.text import bind, split_words, text_or_empty
from repolake.operators.lookup import materialize

PUNCTUATION = string.punctuation
MIN_DICE = 0.8
NOTICE_PAIRS = 40
# Matches that are compared in one go, from left to right: Spark copies what is kept at every step.
SCANNED_TOGETHER = 200
# Words that stand for line breaks and blank lines.
LINE, PARAGRAPH = "\x01", "\x02"

# License texts and notices, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation, either version 3 of
the License, or (at your option) any later version. This program is distributed in the hope that
it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY
or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details. You
should have received a copy of the GNU General Public License along with this program. If not,
see <https://www.gnu.org/licenses/>."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("all-rights-reserved", "All rights reserved."),
    *map(tuple, json.loads(pkgutil.get_data(__package__, "license_texts.json"))),
]


def normalized(text: Column) -> Column:
    """Lower-case text with ASCII punctuation read as blanks."""
    return F.translate(F.lower(text), PUNCTUATION, " " * len(PUNCTUATION))


def word_pairs(words: Column) -> Column:
    """Pairs of neighbouring words, in order, as hashes."""
    return bind(words, lambda w: F.zip_with(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 1, F.lit(0))),
        F.slice(w, F.lit(2), F.greatest(F.size(w) - 1, F.lit(0))),
        lambda first, second: F.xxhash64(first, second)))


def template_pairs(spark: SparkSession, templates: list[tuple[str, str]],
                   min_dice: float) -> list[tuple[int, str, list[int], list[int], int]]:
    """``(id, license, pairs in order, rare pairs, least shared pairs)`` of each template.

    Of m pairs a match shares at least t*m/(2-t), so it holds one of any m + 1 minus that many.
    """
    rows = (spark.createDataFrame(templates, "license string, text string")
                 .select("license", word_pairs(split_words(normalized(F.col("text")))).alias("pairs")).collect())
    uses = Counter(pair for row in rows for pair in row.pairs)
    found = []
    for row in rows:
        distinct = sorted(set(row.pairs), key=lambda pair: (uses[pair], pair))
        least = max(1, -int(-(min_dice * len(distinct) / (2 - min_dice) - 1e-9) // 1))
        if distinct:
            found.append((len(found), row.license, row.pairs, distinct[:len(distinct) - least + 1], least))
    return found


def _run(lo: Column, hi: Column) -> Column:
    return F.struct(lo.cast("int").alias("lo"), hi.cast("int").alias("hi"))


def _units(words: Column) -> Column:
    """The whole text, its paragraphs and its lines as runs of pairs, given words and breaks."""
    def between(breaks: Column, n: Column) -> Column:
        return F.zip_with(F.concat(F.array(F.lit(0)), breaks), F.concat(breaks, F.array(n)),
                          lambda lo, hi: _run(lo, hi - 1))

    marks = F.transform(F.filter(F.transform(words, lambda w, i: F.struct(w.alias("w"), i.alias("i"))),
                                 lambda m: m["w"].isin(LINE, PARAGRAPH)),
                        lambda m, k: F.struct(m["w"].alias("w"), (m["i"] - k).alias("at")))
    return bind(marks, lambda m: bind(F.size(words) - F.size(m), lambda n: F.concat(
        F.array(_run(F.lit(0), n - 1)), between(m["at"], n),
        between(F.filter(m, lambda x: x["w"] == PARAGRAPH)["at"], n))))


def _places(pairs: Column, among: Column) -> Column:
    """Where in ``pairs`` those of ``among`` lie."""
    return F.filter(F.transform(pairs, lambda p, i: F.when(F.array_contains(among, p), i)), lambda i: i.isNotNull())


def _notice_runs(pairs: Column, template: Column, least: Column) -> Column:
    """Runs that start and end with pairs of the template and hold ``least`` of them. As many places
    as the longest run has pairs are looked through from each start, however long the text is."""
    longest = 1.5 * F.size(template)
    return bind(_places(pairs, template), lambda at: F.flatten(F.transform(at, lambda lo, k: F.transform(
        F.filter(F.slice(at, k + least, F.ceil(longest).cast("int")), lambda hi: hi < lo + longest),
        lambda hi: _run(lo, hi + 1)))))


def _aligned_runs(pairs: Column, template: Column, rare: Column) -> Column:
    def runs(at: Column) -> Column:
        starts = F.transform(at, lambda i, k: F.struct(k.alias("k"), F.greatest(
            i + 1 - F.array_position(template, F.get(pairs, i)), F.lit(0)).cast("int").alias("lo")))
        return bind(starts, lambda all_starts: F.flatten(F.transform(
            # Neighbouring pairs mostly agree where the license starts.
            F.filter(all_starts, lambda s, k: ~F.get(all_starts, k - 1)["lo"].eqNullSafe(s["lo"])),
            lambda s: bind(F.slice(at, s["k"] + 1, F.ceil(1.5 * F.size(template)).cast("int")),
                           lambda near: around(s["lo"], near)))))

    def around(lo: Column, near: Column) -> Column:
        last = lambda end: F.array_max(F.filter(near, lambda i: i < end)) + 1
        return F.array(_run(lo, lo + F.size(template)), _run(lo, last(lo + F.size(template))),
                       _run(lo, last(lo + 1.5 * F.size(template))))

    return bind(_places(pairs, rare), runs)


def _best_apart(matches: Column) -> Column:
    """Matches of one template that do not overlap, from left to right: of two that do, the better
    one goes on. The best match of a text always stays."""
    def add(kept: Column, m: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        return (F.when(F.coalesce(last["hi"] <= m["lo"], F.lit(True)), F.concat(kept, F.array(m)))
                 .when(m["dice"] > last["dice"], F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(m)))
                 .otherwise(kept))

    def scan(found: Column) -> Column:
        parts = F.sequence(F.lit(0), F.floor(F.size(found) / SCANNED_TOGETHER).cast("int"))
        return F.flatten(F.transform(parts, lambda part: F.aggregate(
            F.slice(found, part * SCANNED_TOGETHER + 1, F.lit(SCANNED_TOGETHER)), F.slice(found, F.lit(1), F.lit(0)), add)))

    def apart(kept: Column) -> Column:
        """Where two parts meet, their last and first match may still overlap."""
        before = lambda i: F.get(kept, i - 1)
        after = lambda i: F.get(kept, i + 1)
        return F.filter(kept, lambda m, i: ~F.coalesce(
            (before(i)["hi"] > m["lo"]) & (before(i)["dice"] >= m["dice"]), F.lit(False)) & ~F.coalesce(
            (after(i)["lo"] < m["hi"]) & (after(i)["dice"] > m["dice"]), F.lit(False)))

    by_place = F.array_sort(matches, lambda a, b: F.when(a["lo"] != b["lo"], a["lo"] - b["lo"]).otherwise(a["hi"] - b["hi"]))
    return bind(bind(by_place, scan), apart)


def _best_licenses(matches: DataFrame) -> DataFrame:
    """Matches of all templates without those that lie for the most part in a better match of
    about the same length or in one at least twice as long.

    Such a match covers the middle of the other one. It is found by a join on blocks of the text that
    are as long as the match or up to twice as long, so matches far apart never meet.
    """
    level = lambda size: F.ceil(F.log2(size)).cast("int")
    block = lambda at, level: F.floor(at / F.pow(F.lit(2), level)).cast("long")
    size = F.col("hi") - F.col("lo")
    others = (matches.select(F.col("doc_id").alias("id"), F.col("copy").alias("own_copy"), F.col("lo").alias("from"),
                             F.col("hi").alias("to"), F.col("dice").alias("other_dice"), level(size).alias("other_level"))
                     .distinct()
                     .withColumn("first", block(F.col("from"), F.col("other_level")))
                     .withColumn("other_block", F.explode(F.array(F.col("first"), F.col("first") + 1))))
    placed = (matches.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(31))))
                     .withColumn("block", block((F.col("lo") + F.col("hi")) / 2, F.col("level"))))
    other = F.col("to") - F.col("from")
    shared = F.least("hi", "to") - F.greatest("lo", "from")
    beaten = (2 * shared > size) & ((other >= 2 * size) | ((size < 2 * other) & (F.col("other_dice") > F.col("dice"))))
    return (placed.join(others, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("own_copy"))
                        & (F.col("level") == F.col("other_level")) & (F.col("block") == F.col("other_block")), "left")
                  .groupBy(*matches.columns).agg(F.max(F.coalesce(beaten, F.lit(False))).alias("beaten"))
                  .where("NOT beaten"))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  min_dice: float = MIN_DICE) -> DataFrame:
    """``(doc_id, license, dice, passages)``: every license found in each document, with the best
    coefficient and the number of places where it was found; no row for documents without one.

    Null and empty texts match nothing. Different texts of one doc_id are counted together. An
    empty table gives an empty result.
    """
    known = template_pairs(docs.sparkSession, templates, min_dice)
    rare = sorted({pair for row in known for pair in row[3]})
    text = normalized(text_or_empty())
    broken = F.regexp_replace(F.regexp_replace(text, "\n\\s*\n", f" {PARAGRAPH} "), "\n", f" {LINE} ")
    likely = (docs.where(F.exists(word_pairs(split_words(text)), lambda pair: pair.isin(rare)))
                  .select("doc_id", split_words(broken).alias("words"))
                  .select("doc_id", _units(F.col("words")).alias("units"), word_pairs(F.filter(
                      "words", lambda w: ~w.isin(LINE, PARAGRAPH))).alias("pairs")))
    # The templates are a fixed list, so their broadcast does not grow with the documents.
    table = F.broadcast(docs.sparkSession.createDataFrame(
        known, "id int, license string, template array<long>, rare array<long>, least int"))
    shared = (likely.withColumn("id", F.explode(F.sequence(F.lit(0), F.lit(len(known) - 1)))).join(table, "id")
                    .where((F.size("pairs") >= F.col("least"))
                           & (F.size(F.array_intersect("pairs", "template")) >= F.col("least"))))
    pairs, template = F.col("pairs"), F.col("template")
    # Repeated runs change nothing, and Spark compares structs pair by pair to find them.
    runs = (F.when(F.size(template) <= NOTICE_PAIRS, _notice_runs(pairs, template, F.col("least")))
             .otherwise(_aligned_runs(pairs, template, F.col("rare"))))
    size = F.size(F.array_distinct(template))

    def match(run: Column) -> Column:
        dice = bind(F.slice(pairs, run["lo"] + 1, run["hi"] - run["lo"]), lambda part: (
            2 * F.size(F.array_intersect(part, template)) / (F.size(F.array_distinct(part)) + size)))
        return F.struct(dice.alias("dice"), run["lo"].alias("lo"), run["hi"].alias("hi"), F.col("license"))

    long_enough = F.filter(F.concat("units", runs), lambda run: run["hi"] - run["lo"] >= F.col("least"))
    matches = F.filter(F.transform(long_enough, match), lambda m: m["dice"] >= min_dice)
    # Matches are few beside the documents; they are found once for both sides of the next join.
    found = materialize(
        shared.select("doc_id", F.xxhash64("pairs").alias("copy"), F.explode(_best_apart(matches)).alias("m"))
              .select("doc_id", "copy", "m.*").distinct())
    return (_best_licenses(found).groupBy("doc_id", "license")
            .agg(F.max("dice").alias("dice"), F.count(F.lit(1)).alias("passages")))
