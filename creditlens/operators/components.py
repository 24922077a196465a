"""Connected components of a large graph, as iterated DataFrame joins and aggregations.

Every node starts with its own label; each round takes the smallest label
among a node and its neighbours (a map-side-combined ``min`` per node), then
jumps pointers (a node adopts its label's label), which shortens long chains
geometrically. Rounds stop when no label changes. Lineage is cut with a
reliable checkpoint (to the shared checkpoint folder) every round, so a lost
executor recomputes at most one round.

Labels are the node ids themselves (strings), so the component label is its
smallest node id; callers prefix ids to control which node wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.session import Scratch, cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph.

    ``edges`` has string columns ``src`` and ``dst``. Returns (node, component)
    where component is the smallest node id reachable from node.
    """
    both = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
            .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
            .filter(F.col("a").isNotNull() & F.col("b").isNotNull()))
    both = cut_lineage(both.distinct())
    labels = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label")) \
        .select(F.col("a").alias("node"), "label")
    labels = cut_lineage(labels)
    while True:
        # neighbour step: the smallest label among a node's neighbours
        hop = (both.join(labels.withColumnRenamed("node", "b"), "b")
               .groupBy("a").agg(F.min("label").alias("nl"))
               .withColumnRenamed("a", "node"))
        step = (labels.join(hop, "node", "left")
                .select("node", F.least("label", F.coalesce("nl", "label")).alias("label")))
        # pointer jump: adopt the label of the node named by the label
        jump = step.join(step.select(F.col("node").alias("label"), F.col("label").alias("l2")), "label", "left")
        new = jump.select("node", F.least("label", F.coalesce("l2", "label")).alias("label"))
        new = cut_lineage(new)
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").filter(F.col("label") != F.col("old"))
        labels = new
        if changed.limit(1).count() == 0:
            break
    return labels.withColumnRenamed("label", "component")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b): the smallest node that it reaches.

    Each round ties every node's larger neighbours, then its smaller ones, to the smallest of
    them, until nothing changes; the depth halves at least every other round.
    """
    def tie(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        tied = both.join(least, "a")
        if larger:
            tied = tied.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            tied = tied.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
                least.select("a", F.col("m").alias("b")))
        return tied.filter("a != b").distinct()

    scratch = Scratch(links.sparkSession, "components")
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, turn = None, 0
    while True:
        edges = scratch.save(tie(tie(edges, True), False), f"edges-{turn}")
        scratch.remove(f"edges-{turn - 1}")
        turn += 1
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
