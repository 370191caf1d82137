"""Current-state merging, and the identity components against a brute force."""

import random

import pytest
from pyspark.sql import functions as F

from repolake.operators.components import connected_components
from repolake.operators.snapshots import observe
from repolake.plans.changes import current_state, merge_run
from repolake.sources.tables import read_repo_snapshots


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merging_runs_one_by_one_equals_the_end_state(spark, sf0001):
    obs = observe(read_repo_snapshots(spark, sf0001)).cache()
    runs = sorted(r[0] for r in obs.select("run_id").distinct().collect())
    current = None
    for run in runs[:6]:
        current = merge_run(current, obs.where(F.col("run_id") == run)).cache()
    again = merge_run(current, obs.where(F.col("run_id") == runs[5]))
    expected = current_state(obs.where(F.col("run_id").isin(runs[:6])))
    assert _rows(current) == _rows(expected)
    assert _rows(again) == _rows(current)


def _brute_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("shape", ["chain", "random", "stars"])
def test_components_match_union_find(spark, shape):
    rnd = random.Random(7)
    if shape == "chain":
        order = list(range(1, 61))
        rnd.shuffle(order)
        edges = list(zip(order, order[1:]))
    elif shape == "random":
        edges = [(rnd.randint(1, 150), rnd.randint(1, 150)) for _ in range(120)]
    else:
        edges = [(c, c * 100 + k) for c in range(1, 6) for k in range(20)] + [(3, 4)]
    nodes = sorted({n for e in edges for n in e})
    df = spark.createDataFrame(edges, "u bigint, v bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _brute_components(edges, nodes)
