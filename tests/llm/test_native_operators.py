"""Quality rules, line deduplication, source mixing and license scan against plain Python."""

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from repolake.llm import license_scan, line_dedup, quality_rules, queries, source_mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, size int"


def documents(spark, rows):
    """Rows of (doc_id, text, source), with extra columns whose names the operators use too."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", 1) for i, t, s in rows], DOCS)


def statistics(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


ODD_TEXTS = [None, "", " \n\t ", "one", "a b", "a b c", "a b c a b c", "x " * 3000, "a b \U0001f600 c\x0bd\x0ce",
             "same line\nsame line\n\nsame line \n#*$%&|<>", "a b a b a b a", " ".join(map(str, range(20_000)))]


def test_text_statistics_match_plain_python(spark):
    docs = documents(spark, [(i, t, None) for i, t in enumerate(ODD_TEXTS)] + [(0, None, None)])
    rows = quality_rules.apply_quality_rules(docs).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for r in rows:
        expected = statistics(r["row"]["text"])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        failed = expected[0] < 50 or 100 * expected[4] > 50 * expected[0]
        assert r.base_failed == failed
        assert not (failed and r.kept)


def test_statistics_of_stored_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in queries.document_quality(spark, folder).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == statistics(texts[r.doc_id])


def prose(i, n=60):
    return " ".join(f"w{i}x{k}" for k in range(n))


def test_documents_made_of_frequent_lines_are_rejected(spark):
    menu = "\n".join(prose(f"menu{k}", 30) for k in range(4))
    rows = [(i, prose(i), "a") for i in range(40)]
    rows += [(100 + i, f"{menu}\nown {i}", "a") for i in range(30)]          # little of their own
    rows += [(200 + i, f"{prose(200 + i, 200)}\n{menu}", "a") for i in range(5)]  # enough of their own
    rows += [(300 + i, prose(300), "a") for i in range(50)]                  # exact copies of one text
    rows += [(400 + i, f"{menu}\nown {i}", "b") for i in range(5)]           # another host, rarely there
    got = {r["row"]["doc_id"]: r for r in quality_rules.apply_quality_rules(documents(spark, rows)).collect()}
    rejected = {i for i, r in got.items() if not r.kept}
    assert rejected == set(range(101, 130))
    assert got[100].clean_text == f"{menu}\nown 0"  # the first holder stays whole
    assert got[105].clean_text == "own 5"
    assert got[201].clean_text == prose(201, 200)
    good = quality_rules.keep_good(documents(spark, rows))
    assert ", ".join(" ".join(x).replace("bigint", "long") for x in good.dtypes) == DOCS
    assert {(r.doc_id, r.text, r.n_chars) for r in good.collect()} == {
        (i, r.clean_text, len(r.clean_text)) for i, r in got.items() if r.kept}


def test_lines_on_many_sites_are_removed_except_once(spark):
    rows = [(i, f"own {prose(i, 5)}\nshared by all\n\nshared BY all", f"s{i % 14}") for i in range(60)]
    rows += [(100 + i, f"few sites\nown {prose(100 + i, 4)}", f"s{i % 10}") for i in range(60)]
    rows += [(200 + i, f"eleven sites\nown {prose(200 + i, 4)}", f"s{i % 11}") for i in range(60)]
    rows += [(300, None, None), (301, "", "s1")]
    got = {r["row"]["doc_id"]: r for r in line_dedup.remove_widespread_lines(documents(spark, rows)).collect()}
    assert got[0].clean_text == rows[0][1] and got[0].n_removed == 0
    assert all(got[i].clean_text == f"own {prose(i, 5)}\n" and got[i].n_removed == 2 for i in range(1, 60))
    assert all(got[i].n_removed == 0 for i in range(100, 160))
    assert [i for i in range(200, 260) if got[i].n_removed == 0] == [200]
    assert got[300].clean_text == "" and got[300].n_lines == 1


def test_texts_that_share_a_doc_id_lose_only_their_own_lines(spark):
    rows = [(i, f"menu\nown {i}", f"site {i}") for i in range(30)] + [(29, "only here\nmenu", "other")]
    got = line_dedup.remove_widespread_lines(documents(spark, rows)).where("row.doc_id = 29").collect()
    assert sorted(r.clean_text for r in got) == ["only here", "own 29"]


def filled(sizes, weights=(3, 1, 2)):
    """Targets by repeated resharing of what capped sources cannot take."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, target, free = 1.5 * sum(sizes.values()), {}, set(names)
    while free:
        unit = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * unit > 2 * sizes[s]}
        if not over:
            return target | {s: weight[s] * unit for s in free}
        target |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("counts", [[5, 5, 5], [400, 3, 20, 7, 1, 90], [1], [0, 10, 2, 300]])
def test_mix_reaches_its_targets(spark, counts):
    names = [f"s{i}" for i in range(len(counts) - 1)] + [None]
    rows = [(1000 * k + i, "w " * (1 + i % 7), s) for k, (s, n) in enumerate(zip(names, counts)) for i in range(n)]
    rows += [(10 ** 6 + k, None, s) for k, s in enumerate(names)]
    got = source_mixing.repetitions(documents(spark, rows)).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r["row"]["source"]] += r.size
        taken[r["row"]["source"]] += r.size * r.copies
        assert 0 <= r.copies <= 2
    expected = filled(sizes)
    for r in got:
        assert r.target == pytest.approx(expected[r["row"]["source"]])
    for s in sizes:
        assert abs(taken[s] - expected[s]) <= 4 * (sum(r.size ** 2 for r in got if r["row"]["source"] == s) / 4) ** 0.5
    mixed = source_mixing.mix_sources(documents(spark, rows))
    assert mixed.columns == DOCS.replace(",", "").split()[::2]
    assert mixed.count() == sum(r.copies for r in got)
    assert sorted(mixed.collect(), key=str) == sorted(source_mixing.mix_sources(documents(spark, rows)).collect(), key=str)


def dice(a, b):
    def pairs(t):
        w = re.sub(r"[!-/:-@\[-`{-~]", " ", t.lower()).split()
        return set(zip(w, w[1:]))
    a, b = pairs(a), pairs(b)
    return 2 * len(a & b) / (len(a) + len(b)) if a and b else 0


def test_licenses_are_found_by_dice_coefficient(spark):
    mit = dict(reversed(license_scan.TEMPLATES))["MIT"], license_scan.TEMPLATES[2][1]
    texts = [None, "", "plain prose about nothing", f"{prose(1)}\nReleased under the MIT license\n{prose(2)}",
             mit[1], mit[1].replace("Software", "Program", 1), f"intro\n\n{mit[1]}\n\noutro {prose(3)}",
             "All rights reserved.\nAll rights reserved.", "rights", mit[1][:300]]
    docs = documents(spark, [(i, t, None) for i, t in enumerate(texts)])
    got = {(r.doc_id, r.license): r.dice for r in license_scan.scan_licenses(docs).collect()}
    expected = {}
    for i, t in enumerate(texts):
        for unit in {t or "", *re.split(r"\n\s*\n", t or ""), *(t or "").split("\n")}:
            for name, template in license_scan.TEMPLATES:
                d = dice(unit, template)
                if d >= license_scan.MIN_DICE:
                    expected[i, name] = max(d, expected.get((i, name), 0))
    assert {i for i, _ in expected} == {3, 4, 5, 6, 7}
    assert got == pytest.approx(expected)


def test_licenses_within_longer_texts(spark):
    full = {name: text for name, text in reversed(license_scan.TEMPLATES) if len(text) > 300}
    split = lambda text, *starts: re.sub("|".join(starts), lambda m: "\n\n" + m[0], text)
    mit = split(full["MIT"], "The above copyright", "THE SOFTWARE IS")
    texts = {
        "MIT": [mit, mit.replace("to any person", "to any natural or legal person who is"),
                "Copyright (c) 2024 Jane Doe. Released under the MIT License. More words follow."],
        "Apache-2.0": [split(full["Apache-2.0"], "You may obtain", "http:", "Unless required")],
        "GPL-3.0-or-later": [split(full["GPL-3.0-or-later"], "This program is distributed", "You\nshould")],
        "all-rights-reserved": ["Copyright 2020 Example Inc. All rights reserved."],
    }
    cases = [(name, text) for name, group in texts.items() for text in group]
    docs = documents(spark, [(i, f"{prose(1)}\n\n{text}\n\n{prose(2)}", None) for i, (_, text) in enumerate(cases)])
    got = sorted((r.doc_id, r.license, r.passages) for r in license_scan.scan_licenses(docs).collect())
    assert got == [(i, name, 1) for i, (name, _) in enumerate(cases)]


def test_common_licenses_are_told_apart(spark):
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0",
             "MPL-2.0", "Unlicense", "AGPL-3.0-or-later", "GPL-2.0-or-later"]
    longest = {name: max((t for n, t in license_scan.TEMPLATES if n == name), key=len) for name in names}
    docs = documents(spark, [(i, f"{prose(1)}\n{longest[name]}\n{prose(2)}", None) for i, name in enumerate(names)]
                     + [(99, "This work is licensed under the GNU General Public License, version 3.", None)])
    got = sorted((r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect())
    assert got == [*enumerate(names), (99, "GPL-3.0")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert quality_rules.apply_quality_rules(none).count() == 0
    assert line_dedup.remove_widespread_lines(none).count() == 0
    assert source_mixing.mix_sources(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0


def test_every_notice_of_a_long_text_is_counted(spark):
    text = "Released under the MIT License.\n" * 1000
    docs = spark.createDataFrame([(1, text), (None, text)], "doc_id long, text string")
    got = {(r.doc_id, r.license, r.dice, r.passages) for r in license_scan.scan_licenses(docs).collect()}
    assert got == {(1, "MIT", 1.0, 1000), (None, "MIT", 1.0, 1000)}
