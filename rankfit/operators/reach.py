"""Directed reach in a graph given as a table of edges: who gets where, and back again."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfit.operators.graph import node_hash
from rankfit.operators.reach_blocks import reach_of_sources
from rankfit.operators.skew import join_unique
from rankfit.session import checkpointed

# Registers of a reach sketch, as a power of two: 2.3 % standard error in 2 KB.
SKETCH_POWER = 11


def estimate_reach(edges: DataFrame, nodes: DataFrame, hops: int = 3, power: int = SKETCH_POWER) -> DataFrame:
    """``(node, reach)``: about how many nodes lie at most ``hops`` edges away, itself included.

    Each node keeps a distinct-count sketch; one round per hop merges those of the nodes it
    points to.  Sketches have a fixed size, so no node's reach is ever listed.  They travel between
    blocks of nodes, or along every edge if a node has too many edges for a block.
    """
    found = reach_of_sources(edges, hops, power)
    if found is None:
        return _reach_by_edge(edges, nodes, hops, power)
    numbered = nodes.select("node").distinct().withColumn("number", node_hash(0, "node"))
    return numbered.join(found, "number", "left").select("node", F.coalesce("reach", F.lit(1)).cast("long").alias("reach"))


def _reach_by_edge(edges: DataFrame, nodes: DataFrame, hops: int, power: int) -> DataFrame:
    own = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    steps = checkpointed(edges.select("src", "dst").unionByName(own).distinct())
    sketches = steps.groupBy("src").agg(F.hll_sketch_agg("dst", power).alias("sketch"))
    for _ in range(hops - 1):
        known = checkpointed(sketches).select(F.col("src").alias("dst"), "sketch")
        sketches = join_unique(steps, known, "dst").groupBy("src").agg(F.hll_union_agg("sketch").alias("sketch"))
    return sketches.select(F.col("src").alias("node"), F.hll_sketch_estimate("sketch").alias("reach"))


EDGES_PER_PARTITION = 500_000


def _kept_by(end: str, edges: DataFrame) -> DataFrame:
    """The edges cached in partitions by one end, so that a join on it moves only what it brings to them."""
    partitions = max(2, math.ceil(edges.count() / EDGES_PER_PARTITION))
    return edges.repartition(partitions, end).persist(StorageLevel.MEMORY_AND_DISK)


def _trimmed(edges: DataFrame) -> DataFrame:
    """The edges that may lie on a cycle: others begin at a node nothing leads to, or end at a dead end."""
    left = edges.count()
    while left:
        inner = edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
        edges = checkpointed(inner.join(inner.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi"))
        before, left = left, edges.count()
        # Long chains are left to the colouring, which needs no round for each of their nodes.
        if left > 0.9 * before:
            break
    return edges


def _colours(edges: DataFrame) -> DataFrame:
    """``(node, colour)``: the first node, in an arbitrary order, from which each can be reached, itself included.

    In an arbitrary order long chains fall into several colours, not into one.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    own = F.struct(F.xxhash64("node").alias("place"), "node")
    colours = checkpointed(ends.select("node", own.alias("colour"), F.lit(True).alias("fresh")))
    while not colours.where("fresh").isEmpty():
        told = (
            edges.join(colours.where("fresh").select(F.col("node").alias("src"), "colour"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("colour").alias("told"))
        )
        better = F.coalesce(F.col("told") < F.col("colour"), F.lit(False))
        colours = checkpointed(
            colours.join(told, "node", "left").select("node", F.when(better, F.col("told")).otherwise(F.col("colour")).alias("colour"), better.alias("fresh"))
        )
    return colours.select("node", F.col("colour.node").alias("colour"))


def _leading_back(edges: DataFrame, colours: DataFrame) -> DataFrame:
    """``(node, colour)`` of the nodes that lead back to the node their colour is named after.

    Both ends of ``edges`` have the same colour.
    """
    edges = _kept_by("dst", edges)
    found = checkpointed(colours.where(F.col("node") == F.col("colour")).withColumn("fresh", F.lit(True)))
    while not found.where("fresh").isEmpty():
        before = edges.join(found.where("fresh").select(F.col("node").alias("dst"), "colour"), "dst")
        more = before.select(F.col("src").alias("node"), "colour").distinct().join(found, "node", "left_anti")
        found = checkpointed(found.withColumn("fresh", F.lit(False)).unionByName(more.withColumn("fresh", F.lit(True))))
    edges.unpersist()
    return found.select("node", "colour")


def strong_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on a cycle of ``(src, dst)`` edges, self-loops included.

    Nodes have the same component if each can be reached from the other; it is named after its
    smallest node.  Each pass colours all nodes by the first node that reaches them.  Nodes of a
    component share a colour, so edges between colours go, and the nodes that lead back to their
    colour's own node are a whole component.  Every colour yields one at a time.
    """
    edges = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL")
    loops = edges.where("src = dst").select(F.col("src").alias("node"), F.col("src").alias("component"))
    left, found = checkpointed(edges.where("src <> dst").distinct()), []
    while True:
        left = _trimmed(left)
        if left.isEmpty():
            break
        left = _kept_by("src", left)
        colours = _colours(left)
        ends = [colours.select(F.col("node").alias(end), F.col("colour").alias(f"{end}_colour")) for end in ("src", "dst")]
        within = left.join(ends[0], "src").join(ends[1], "dst").where("src_colour = dst_colour")
        before, left = left, checkpointed(within.select("src", "dst"))
        before.unpersist()
        back = checkpointed(_leading_back(left, colours))
        found.append(back.select("node", F.col("colour").alias("component")))
        for end in ("src", "dst"):
            left = left.join(back.select(F.col("node").alias(end)), end, "left_anti")
        left = checkpointed(left.select("src", "dst"))
    members = loops
    for part in found:
        members = members.unionByName(part)
    # A coloured node that nothing leads back to is its own component, without a cycle.
    largest = members.groupBy("component").agg(F.countDistinct("node").alias("n"), F.min("node").alias("name"))
    named = members.join(largest, "component").groupBy("node").agg(F.max_by("name", "n").alias("component"), F.max("n").alias("n"))
    return named.join(loops.distinct().select("node", F.lit(True).alias("loop")), "node", "left").where("n > 1 OR loop").select("node", "component")
