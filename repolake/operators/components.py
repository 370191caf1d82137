"""Connected components of a large undirected graph, as iterated DataFrame joins.

Every node carries a label, at first the least node next to it. Each round lowers labels in
two ways: a node takes the least label among its neighbours and hands it on to the node it was
labelled with before, and then every label is replaced by that node's own label, which halves
the distances to go. Labels only ever fall, so a round that leaves their sum unchanged has
changed nothing, and all nodes of a component then carry its least node.

A node may have a third of all edges, and a component a third of all nodes. Joins therefore
read plain tables in which the node's label is one row, so adaptive execution can split the
side with the many rows, and aggregates combine before they shuffle. Each round is
checkpointed to the shared folder: the lineage stays short and a lost executor costs at most
one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolake.lake import ensure_checkpoint_dir


def _lowered(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels after each node and its former label have seen the labels next to the node."""
    near = (pairs.join(labels, pairs["v"] == labels["node"])
                 .groupBy("u").agg(F.min("label").alias("near")))
    offers = labels.join(near, labels["node"] == near["u"]).select(F.inline(F.array(
        F.struct("node", F.least("label", "near").alias("label")),
        F.struct(F.col("label").alias("node"), F.least("label", "near").alias("label")))))
    return offers.groupBy("node").agg(F.min("label").alias("label"))


def _shortcut(labels: DataFrame) -> DataFrame:
    """Labels replaced by their own labels."""
    parents = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
    return labels.join(parents, "label").select("node", F.col("next").alias("label"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(u, v)``; component is its least node.

    Nodes are BIGINT. Self-loops ``(n, n)`` are allowed and make isolated nodes appear.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = (edges.select(F.inline(F.array(F.struct("u", "v"),
                                           F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
                  .distinct().checkpoint(eager=True))
    labels = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("label"))
    labels = labels.withColumnRenamed("u", "node").checkpoint(eager=True)
    total = F.sum(F.col("label").cast("decimal(38,0)"))
    before = labels.agg(total).first()[0]
    while before is not None:
        labels = _shortcut(_lowered(pairs, labels).checkpoint(eager=True)).checkpoint(eager=True)
        after = labels.agg(total).first()[0]
        if after == before:
            break
        before = after
    return labels.select("node", F.col("label").alias("component"))
