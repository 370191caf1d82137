"""Packing: plans against exhaustive search, and tokens against the tokenizer itself."""

import os
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np

from repolake.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest(lengths, capacity):
    @cache
    def bins(left, room):
        if not left:
            return 0
        options = [1 + bins(left, capacity)] if room < capacity else []
        for i, x in enumerate(left):
            if x <= room and (i == 0 or left[i - 1] != x):
                options.append(bins(left[:i] + left[i + 1:], room - x))
        return min(options)
    return 1 + bins(tuple(sorted(lengths)), capacity) if lengths else 0


def n_sequences(plan, counts, capacity):
    placed = Counter()
    for filling, times in plan:
        assert sum(filling) <= capacity and times > 0
        for x in filling:
            placed[x] += times
    assert placed == Counter(counts)
    return sum(times for _, times in plan)


def test_plans_hold_every_piece_and_need_few_sequences():
    rng = random.Random(2)
    for _ in range(60):
        counts = Counter(rng.randint(2, 12) for _ in range(rng.randint(0, 9)))
        found = n_sequences(packing.plan_sequences(counts, 12), counts, 12)
        assert found == fewest(list(counts.elements()), 12) >= packing.least_sequences(counts, 12)
    for size in (1, 50, 5000):
        counts = Counter(min(4096, int(rng.lognormvariate(6, 1)) + 1) for _ in range(size))
        first = packing.best_fit(counts, 4096)
        best = n_sequences(packing.complete_bins(counts, 4096, first), counts, 4096)
        assert -(-sum(x * n for x, n in counts.items()) // 4096) <= best <= n_sequences(first, counts, 4096)


def test_sequences_that_can_be_filled_exactly_are():
    pieces = Counter([2096, 1736, 1576, 1560, 1320, 1200, 1040, 960, 800])
    assert n_sequences(packing.plan_sequences(pieces), pieces, 4096) == 3
    rng = random.Random(6)
    for n in range(3, 60):
        cuts = [sorted(rng.sample(range(1, 4096), 2)) for _ in range(n % 5 + 3)]
        pieces = Counter(x for a, b in cuts for x in (a, b - a, 4096 - b))
        assert n_sequences(packing.plan_sequences(pieces), pieces, 4096) == len(cuts)


def test_packed_pieces_give_back_the_tokens(spark):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    odd = [None, "", " \n", "Don't STOP me  now\x1cor then ΣΑΣ İstanbul é", "á ́b 12345 <|endoftext|>x",
           "word " * 9000, "x" * 3000, "\U0001f600‍\U0001f600 你好 $%"]
    rows = [(i, t) for i, t in enumerate(odd)]
    rows += [(100 + i, " ".join(f"w{rng.randrange(999)}'s" for _ in range(rng.randrange(900)))) for i in range(150)]
    rows += [rows[5], rows[3]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, length int")
    pieces = packing.token_pieces(docs, TOKENIZER)
    got = packing.pack_pieces(pieces).collect()
    tokenizer, expected = Tokenizer.from_file(TOKENIZER), Counter()
    for i, t in rows:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        expected.update((i, k, s, tuple(ids[s:s + 4096])) for k, s in enumerate(range(0, len(ids), 4096)))
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == expected
    sequences = defaultdict(list)
    for r in got:
        assert r.length == len(r.ids) // 4
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= sum(r.length for r in got) // 4096 + 2


def test_pieces_are_numbered_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 100)
    pieces = spark.range(2000).selectExpr("id AS doc_id", "0 AS piece", "IF(id % 3 = 0, 5L, 1 + id % 9) AS length")
    got = packing.pack_pieces(pieces, 10).collect()
    places = [(r.sequence_id, r.offset + k) for r in got for k in range(r.length)]
    assert len(got) == 2000 and len(set(places)) == len(places)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_pieces(packing.token_pieces(none, TOKENIZER)).count() == 0
