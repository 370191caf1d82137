"""Removal of repeated strings against a count of all strings."""

import random
from collections import Counter

import pytest

from repolake.llm import repeated_text

DOCS = "doc_id long, text string, data string, runs int"


def expected(rows, span):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i:i + span] for t in texts for i in range(len(t) - span + 1))
    for (doc_id, _), t in zip(rows, texts):
        gone = [False] * len(t)
        for i in range(len(t) - span + 1):
            if seen[t[i:i + span]] > 1:
                gone[i:i + span] = [True] * span
        starts = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield doc_id, len(t), sum(gone), starts, bytes(b for b, g in zip(t, gone) if not g)


@pytest.mark.parametrize("span, together", [(200, 5000), (48, 5000), (200, 3)])
def test_all_repeated_strings_are_removed(spark, monkeypatch, span, together):
    monkeypatch.setattr(repeated_text, "MAX_TOGETHER", together)
    rng = random.Random(span)
    prose = lambda n: "".join(rng.choices("abcdefgh éü\n", k=n))
    passages = [prose(n) for n in (span - 30, span, span + 1, 3 * span, 1500)]
    rows = [(0, None), (1, ""), (2, "short"), (3, "x" * 700), (4, "xy" * 400), (5, "x" * (span - 1))]
    for i in range(10, 60):
        parts = [prose(rng.randrange(400)), rng.choice(passages), prose(rng.randrange(3)),
                 rng.choice(passages)[rng.randrange(20):], prose(rng.randrange(400))]
        rows.append((i, "".join(parts)))
    near = list(prose(2500))
    for i in range(60, 70):  # near copies, each with another change
        near[rng.randrange(len(near))] = "#"
        rows.append((i, "".join(near)))
    rows += [rows[20], (20, prose(900)), (21, rows[25][1])]  # a repeated row and repeated ids
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)
    got = [(r.doc_id, r.n_bytes, sum(x.hi - x.lo for x in r.runs), len(r.runs), bytes(r.kept))
           for r in repeated_text.remove_repeated_text(docs, span).collect()]
    assert sorted(got) == sorted(expected(rows, span))


def test_empty_table(spark):
    assert repeated_text.remove_repeated_text(spark.createDataFrame([], DOCS)).count() == 0
