"""Trie of the prefixes that conversations share, with totals over every subtree.

A node is a distinct sequence of first turns. It is known by a sum of hashes of its turns and their
places, so a node's id follows from running sums, and a conversation of any length is numbered and
summed in pieces that lie in different tasks.

Totals over subtrees come from a centroid decomposition of the forest of parent edges. While a
component has more nodes than one task should hold, it is cut at its centroid: the deepest node with
at least half of the component's turns at or below it. What lies below, the component's lower total,
is added to the nodes on the path from the centroid up to the component's top. Then the centroid
goes, and the pieces it held together are components of their own, each with at most half of the
turns. So long conversations take few steps, and so do nodes with many children. Components
that fit are summed within a task. Every pair of a node and one below it is separated once, so
each total is complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolake.llm.tables import stored
from repolake.operators.lookup import bounded_lookup

# Most nodes of a component that is not cut further, and nodes summed in one task.
COMPONENT_NODES = 20_000
TASK_NODES = 500_000
# Turns of one conversation that are summed, or looked up, together.
BLOCK_TURNS = 10_000
# The node without a turn.
ROOT = "named_struct('a', 0L, 'b', 0L)"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, n_turns, role, text)``: the turns of each conversation numbered from 1.

    They are ordered by turn, null first, then by role and text, a null of which is read as
    empty. Turns without a conv_id belong to no conversation and are left out.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    dealt = stored(rows.orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "text").select(
        "conv_id", "role", "text", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")),
        "ordered-turns")
    runs = dealt.groupBy("conv_id", "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("conv_id", "task", F.sum("n").over(whole).alias("n_turns"),
                       (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return dealt.join(runs, ["conv_id", "task"]).select(
        "conv_id", (F.col("row") + F.col("shift")).alias("place"), "n_turns", "role", "text")


def _paths(numbered: DataFrame, conversations: DataFrame) -> DataFrame:
    """``(conv_id, depth, node, above, left, bytes)``: the node that each conversation reaches with
    each turn, the one before, the turns from there on, and the bytes of the turn's text."""
    turn = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    half = lambda seed, shift: F.shiftrightunsigned(F.xxhash64(F.lit(seed), "place", "turn"), shift).bitwiseAND(0xFFFFFFFF)
    lanes = {"a": half(1, 32), "b": half(1, 0), "c": half(2, 32), "d": half(2, 0)}
    block = F.floor(F.col("place") / BLOCK_TURNS)
    turns = stored(numbered.select(
        "conv_id", "place", "n_turns", F.octet_length("text").cast("long").alias("bytes"), turn.alias("turn"))
        .select("conv_id", "place", "n_turns", "bytes", block.alias("block"),
                *[lane.alias(name) for name, lane in lanes.items()]), "turn-hashes")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").agg(*[F.sum(x).alias(x) for x in lanes]).select(
        "conv_id", "block", *[F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(f"{x}0") for x in lanes])
    so_far = Window.partitionBy("conv_id", "block").orderBy("place")
    summed = turns.select("*", *[F.sum(x).over(so_far).alias(f"{x}1") for x in lanes]).join(blocks, ["conv_id", "block"])

    def node(total):
        low = {x: total(x).bitwiseAND(0xFFFFFFFF) for x in lanes}
        return F.struct(F.shiftleft(low["a"], 32).bitwiseOR(low["b"]).alias("a"),
                        F.shiftleft(low["c"], 32).bitwiseOR(low["d"]).alias("b"))

    after = summed.select(
        "conv_id", F.col("place").alias("depth"), node(lambda x: F.col(f"{x}0") + F.col(f"{x}1")).alias("node"),
        node(lambda x: F.col(f"{x}0") + F.col(f"{x}1") - F.col(x)).alias("above"),
        (F.col("n_turns") - F.col("place") + 1).alias("left"), "bytes")
    lengths = turns.where("place = 1").select("conv_id", "n_turns")
    start = (conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
             .join(lengths, "conv_id", "full_outer")
             .select("conv_id", F.lit(0).cast("long").alias("depth"), F.expr(ROOT).alias("node"),
                     F.lit(None).cast("struct<a: long, b: long>").alias("above"),
                     (F.coalesce("n_turns", F.lit(0)) + 1).alias("left"), F.lit(0).cast("long").alias("bytes")))
    return after.unionByName(start)


def _sums_in_tasks(components: DataFrame) -> DataFrame:
    """``(node, n_leaves, saved)`` with totals over what lies below in the same component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        conv, depth, parent, component, leaves, saved = (
            table.column(c).to_numpy().copy() for c in ("conv_id", "depth", "parent", "component", "leaves", "saved"))
        order = np.lexsort((conv, depth))
        levels, starts = np.unique(depth[order], return_index=True)
        bounds = [*starts.tolist(), len(order)]
        for i in range(len(levels) - 1, 0, -1):  # from the deepest level, add each node to its parent
            if levels[i - 1] != levels[i] - 1:
                continue
            here, above = order[bounds[i]:bounds[i + 1]], order[bounds[i - 1]:bounds[i]]
            at = np.minimum(np.searchsorted(conv[above], parent[here]), len(above) - 1)
            inside = (conv[above[at]] == parent[here]) & (component[above[at]] == component[here])
            np.add.at(leaves, above[at[inside]], leaves[here[inside]])
            np.add.at(saved, above[at[inside]], saved[here[inside]])
        sums = pa.table({"node": table.column("node"), "leaves": leaves, "saved": saved})
        yield from sums.to_batches(max_chunksize=10_000)

    tasks = components.count() // TASK_NODES + 1
    return (components.select("node", "conv_id", "depth", F.coalesce("parent_conv_id", F.lit(-1)).alias("parent"),
                              F.xxhash64("top").alias("component"), "leaves", "saved")
            .repartition(tasks, "component")
            .mapInArrow(run, "node struct<a: long, b: long>, leaves long, saved long"))


def subtree_totals(nodes: DataFrame, paths: DataFrame, component_nodes: int = COMPONENT_NODES) -> DataFrame:
    """``(node, leaves, saved)``: both columns of ``nodes`` summed over each node's subtree.

    ``nodes`` has ``(node, depth, conv_id, parent_conv_id, weight, leaves, saved, top)``, where
    conv_id is a conversation through the node, weight counts the turns at or below it and top is
    its tree's root; ``paths`` has the nodes of every conversation by depth.
    """
    rest, totals = nodes, []
    while True:
        sizes = rest.groupBy("top").agg(F.count(F.lit(1)).alias("n"), F.max("weight").alias("whole"))
        large = bounded_lookup(sizes.where(F.col("n") > component_nodes).select("top", "whole"))
        totals.append(_sums_in_tasks(rest.join(large, "top", "left_anti")))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, totals).groupBy("node").agg(
                F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        rest = rest.join(large, "top")
        centroids = bounded_lookup(
            rest.where(2 * F.col("weight") >= F.col("whole")).groupBy("top")
                .agg(F.max_by(F.struct("node", "depth", "conv_id", "weight"), "depth").alias("centroid")))
        rest = rest.drop("whole").join(centroids, "top").withColumn("block", F.floor(F.col("depth") / BLOCK_TURNS))
        # A conversation's nodes lie below the centroid if its path leads through it.
        deeper = rest.where(F.col("depth") > F.col("centroid.depth")).select(
            "top", "conv_id", "block", F.col("centroid.node").alias("above"),
            (F.col("centroid.depth") + 1).alias("depth")).distinct()
        below = (deeper.join(paths.select("conv_id", "depth", "above", F.col("node").alias("next")),
                             ["conv_id", "depth", "above"]).select("top", "conv_id", "block", "next"))
        is_centroid = F.col("node") == F.col("centroid.node")
        split = stored(rest.join(below, ["top", "conv_id", "block"], "left").withColumn(
            "next", F.when(F.col("depth") > F.col("centroid.depth"), F.col("next"))), "trie-split")
        lower = bounded_lookup(split.where(F.col("next").isNotNull() | is_centroid).groupBy("top").agg(
            F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.first("centroid").alias("centroid")))
        upward = (paths.select(F.col("conv_id").alias("through"), "node", F.col("depth").alias("at"))
                  .join(lower, (F.col("through") == F.col("centroid.conv_id")) & (F.col("at") <= F.col("centroid.depth")))
                  .select("top", "node", "leaves", "saved", F.col("centroid.weight").alias("lost")))
        upward = stored(upward.join(split.select("top", "node"), ["top", "node"]), "trie-paths")
        totals.append(upward.select("node", "leaves", "saved"))
        rest = stored(
            split.where(~is_centroid).join(upward.select("top", "node", "lost"), ["top", "node"], "left").select(
                "node", "depth", "conv_id", "parent_conv_id",
                (F.col("weight") - F.coalesce("lost", F.lit(0))).alias("weight"), "leaves", "saved",
                F.coalesce("next", "top").alias("top")), "trie-components")


def _ends(paths: DataFrame) -> DataFrame:
    """``(node, ends_sha256)`` of the conversations that end at each node, for nodes that have some.

    Their ids are joined in blocks of neighbouring ids; one task then hashes a node's blocks in
    order, holding one at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)] if done else
                                             [pa.array([], t) for t in schema.types], schema=schema)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*node, digest.hexdigest()), schema.types)],
                                             schema=schema)

    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = (paths.where("left = 1").groupBy("node", F.floor(F.col("conv_id") / BLOCK_TURNS).alias("block"))
                   .agg(ids.alias("ids")))
    return (blocks.select("node.a", "node.b", "block", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "block")
                  .mapInArrow(run, "a long, b long, ends_sha256 string")
                  .select(F.struct("a", "b").alias("node"), "ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                component_nodes: int = COMPONENT_NODES) -> DataFrame:
    """One row per node of the conversations' trie.

    ``turns`` has columns conv_id, turn, role and text (see :func:`numbered_turns`);
    ``conversations`` may name more conv_ids, which have no turns. A node is told by ``conv_id``,
    its least member, and ``depth``; the root has depth 0. The other columns: ``parent_conv_id``
    (null for the root), ``n_convs`` (conversations that start with it), ``n_children``,
    ``n_leaves`` (childless nodes in its subtree), ``saved_tokens`` (summed over its subtree: bytes
    of the node's last text, for every member but one, which need not be processed again) and
    ``ends_sha256`` (hash of the conv_ids that end there). Repeated rows are turns of their own. No
    conversation gives no row.
    """
    paths = stored(_paths(numbered_turns(turns), turns if conversations is None else
                          turns.select("conv_id").union(conversations.select("conv_id"))), "paths")
    members = stored(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("above").alias("above"),
        F.count(F.lit(1)).alias("n_convs"), F.sum("left").alias("weight"), F.first("bytes").alias("bytes")), "members")
    children = members.groupBy(F.col("above").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = members.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(
        members.join(children, "node", "left").join(parents, "above", "left").select(
            "node", "depth", "conv_id", "parent_conv_id", "n_convs", "weight",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.col("n_children").isNull().cast("long").alias("leaves"),
            ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"), F.expr(ROOT).alias("top")), "nodes")
    totals = subtree_totals(nodes.drop("n_convs", "n_children"), paths, component_nodes)
    return (nodes.drop("leaves", "saved", "top").join(totals, "node").join(_ends(paths), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
