"""Line deduplication against a plain count of sites."""

import random
from collections import Counter, defaultdict

import pytest

from repolake.llm import line_dedup

WHITE = " \t\n\x0b\f\r"


def expected(rows, max_sites):
    sites, ids = defaultdict(set), defaultdict(set)
    for doc_id, text, site in rows:
        for line in filter(None, (x.strip(WHITE).lower() for x in (text or "").split("\n"))):
            sites[line].add(site)
            ids[line].add(doc_id)
    first = {line: min((i for i in own if i is not None), default=None) for line, own in ids.items()}
    result = Counter()
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(sites.get(x.strip(WHITE).lower(), ())) <= max_sites
                or first[x.strip(WHITE).lower()] == doc_id]
        result[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    return result


@pytest.mark.parametrize("listed", [0, 100_000])
def test_equals_counting_sites(spark, monkeypatch, listed):
    monkeypatch.setattr(line_dedup, "DEFAULT_MAX_BROADCAST_ROWS", listed)
    rnd = random.Random(3)
    menus = ["Home | About", " home | about\t", "", " ", "Copyright", "é ü", *(f"rare {i}" for i in range(40))]
    rows = [(i + (1 << 60), "\n".join(rnd.choices(menus, k=rnd.randrange(8))), rnd.choice([None, *map(str, range(8))]))
            for i in range(300)]
    rows += [(None, "Home | About\nno id", "9"), (None, None, "8"), (5, None, None), *rows[:9]]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, source string, lines string, first int")
    got = line_dedup.remove_widespread_lines(docs, max_sites=3)
    assert Counter((r["row"]["doc_id"], r.clean_text, r.n_lines, r.n_removed) for r in got.collect()) == expected(rows, 3)


def test_empty_table(spark):
    assert line_dedup.remove_widespread_lines(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
