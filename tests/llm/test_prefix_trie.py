import hashlib
import random
from collections import defaultdict

import pytest

from repolake.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def expected(rows, others=()):
    """The trie's nodes from every prefix of every conversation."""
    turns = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c, own in convs.items():
        for depth in range(len(own) + 1):
            members[own[:depth]].append(c)
    for node in filter(None, members):
        children[node[:-1]].append(node)
    leaves, saved, result = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if convs[c] == node)
        result.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                       len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=str)


def made_up_turns(seed):
    """Made-up chats of few different turns, with nulls, repeated rows and places, and a long one
    that others branch off from."""
    rnd = random.Random(seed)
    rows = [(c, rnd.choice([None, *range(4)]), rnd.choice(["user", "bot", None]), rnd.choice(["hi", "é", "", None]))
            for c in rnd.choices(range(-5, 60), k=200)]
    long = [(i, "user", f"step {i % 3}") for i in range(120)]
    rows += [((1 << 60) + 1, *t) for t in long] + [((1 << 60) + k, *t) for k in range(2, 9) for t in long[:15 * k]]
    return rows + rows[:5] + [(None, 1, "user", "of no conversation")]


@pytest.mark.parametrize("component_nodes", [1, 10, 20_000])
def test_equals_listing_every_prefix(spark, component_nodes):
    rows = made_up_turns(component_nodes)
    others = spark.createDataFrame([(3,), (1000,), (None,)], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, TURNS), others, component_nodes)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                           "ends_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, [3, 1000])


def test_many_conversations_end_at_one_node(spark):
    rows = [(c, 0, "user", "hello") for c in range(0, 45_000, 3)]
    got = prefix_trie(spark.createDataFrame(rows, TURNS))
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).collect() == []
