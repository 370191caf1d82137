"""Exact and near duplicates and the filter behind them, against plain Python."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from repolake.llm import exact_dedup, fuse_filter, simhash_dedup

DOCS = "doc_id long, text string, kept string, digest int"


def documents(spark, rows):
    """Rows of (doc_id, text), with extra columns whose names the operators use too."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 1000, 60_000])
def test_fuse_filter_has_every_member_and_few_others(n):
    keys = np.random.default_rng(n).integers(0, 2 ** 63, 2 * n + 1000, dtype=np.uint64)
    built = fuse_filter.build(np.concatenate([keys[:n], keys[:n // 2]]))
    assert fuse_filter.contains(built, keys[:n]).all()
    if n >= 10:  # with next to no members, most slots are zero
        assert fuse_filter.contains(built, keys[n:]).mean() < 0.02
    if n == 60_000:
        assert len(built) < 1.3 * n


ODD = [None, "", " \n", "a b", "ab", "a\tb ", "A b", "a b", "x" * 100_000, "x " * 100_000, "\U0001f600 é"]


def test_exact_duplicates_match_grouping_by_text(spark):
    rng = random.Random(3)
    rows = [(i, ODD[i % len(ODD)] if i % 3 else f"text {rng.randrange(40)}" + " " * rng.randrange(3))
            for i in range(400)]
    rows += [rows[5], rows[5], rows[7]]  # repeated rows
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    docs = documents(spark, rows)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        plain = re.sub(r"[\x20\x09-\x0D]", "", texts[r.doc_id] or "")
        assert r.digest == hashlib.sha256(plain.encode()).digest()
        assert (r.keep_id, r.group_size) == (min(groups[plain])[1], len(groups[plain]))
        assert r.kept == (r.doc_id == r.keep_id)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(min(g)[1] for g in groups.values())


def simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    rows = [(i, t) for i, t in enumerate([None, "", "One", "one two", "ONE TWO", "Été été x y", "a b c a b c"])]
    for base in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(300)]
        for copy in range(12):
            words[rng.randrange(300)] = f"new{copy}"  # copies drift apart step by step
            rows.append((1000 - 20 * base + copy, " ".join(words)))
    rows.append(rows[-1])
    prints = {i: simhash(t) for i, t in rows}
    parent = {i: i for i in prints}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in prints:
        for j in prints:
            if bin(prints[i] ^ prints[j]).count("1") <= 2:
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    docs = documents(spark, rows)
    got = simhash_dedup.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == {i: find(i) for i in prints}
    assert 10 < len({find(i) for i in prints}) < len(prints) - 20
    left = simhash_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({find(i) for i in prints})


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert exact_dedup.drop_exact_duplicates(none).count() == 0
    assert simhash_dedup.drop_near_duplicates(none).count() == 0
