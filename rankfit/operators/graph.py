"""Directed multigraphs held as edge tables.

The canonical graph is an edge table ``(src, dst)`` in which duplicate edges and
self-loops are kept: a repeated edge acts as a weight.  Adjacency lists
``(src, neighbors)`` are only an input and output format.  Optional ``graph_cols``
key several independent graphs held in one table (one per carrier, one per month...).

Every operator here collapses repeated edges into ``(src, dst, mult)`` before anything
else is shuffled, so a hub with millions of repeated edges costs one row per distinct
neighbour after the map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def edges_from_adjacency(adjacency: DataFrame, src: str = "src", neighbors: str = "neighbors") -> DataFrame:
    """One ``(src, dst)`` row per non-NULL list element.

    Repeated ``src`` rows simply add their elements (their lists are concatenated); empty
    and NULL lists give nothing; duplicates and self-links are kept.
    """
    return (
        adjacency.select(F.col(src).alias("src"), F.explode(F.col(neighbors)).alias("dst"))
        .where(F.col("dst").isNotNull())
    )


def edge_multiplicity(edges: DataFrame, graph_cols: Sequence[str] = ()) -> DataFrame:
    """``(graph_cols.., src, dst, mult)``: one row per distinct edge with its repeat count."""
    return edges.groupBy(*graph_cols, "src", "dst").agg(F.count(F.lit(1)).alias("mult"))


def out_degree(edges: DataFrame, graph_cols: Sequence[str] = ()) -> DataFrame:
    """``(graph_cols.., src, out_degree)``: edges leaving each source, duplicates and
    self-loops included.  Sources without an edge have no row."""
    return edges.groupBy(*graph_cols, "src").agg(F.count(F.lit(1)).alias("out_degree"))


def build_adjacency(edges: DataFrame, graph_cols: Sequence[str] = ()) -> DataFrame:
    """``(graph_cols.., src, neighbors)`` with every edge target, duplicates kept, sorted
    ascending (binary string order for strings).

    The group step only moves ``(dst, mult)`` pairs, so its size per source is bounded
    by the number of distinct neighbours; the repeats are expanded in the final
    projection.
    """
    pairs = edge_multiplicity(edges, graph_cols)
    grouped = pairs.groupBy(*graph_cols, "src").agg(
        F.sort_array(F.collect_list(F.struct("dst", "mult"))).alias("pairs")
    )
    return grouped.select(
        *graph_cols,
        "src",
        F.flatten(
            F.transform("pairs", lambda p: F.array_repeat(p["dst"], p["mult"].cast("int")))
        ).alias("neighbors"),
    )


def weighted_edges(edges: DataFrame, graph_cols: Sequence[str] = (), size_col: str | None = None) -> DataFrame:
    """``(graph_cols.., src, dst, weight)`` with ``weight = mult / out_degree(src)``.

    Sending ``rank(src) * weight`` along a distinct edge equals sending
    ``rank(src) / out_degree(src)`` along each of its ``mult`` copies.  With ``size_col``,
    an edge row counts as much as that column says instead of once.
    """
    keys = [*graph_cols, "src"]
    if size_col is None:
        pairs = edge_multiplicity(edges, graph_cols)
    else:
        pairs = edges.groupBy(*keys, "dst").agg(F.sum(size_col).alias("mult"))
    degree = pairs.groupBy(*keys).agg(F.sum("mult").alias("deg"))
    return pairs.join(degree, keys).select(
        *graph_cols, "src", "dst", (F.col("mult") / F.col("deg")).alias("weight")
    )


def rank_contributions(edges: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """``(src, dst, contribution)``: one row per edge (duplicates stay separate rows)
    carrying ``rank(src) / out_degree(src)``.

    Sources without a rank send nothing (inner join).  Without ``ranks`` every source
    has rank 1.0.
    """
    degree = out_degree(edges)
    sent = edges.join(degree, "src")
    if ranks is None:
        return sent.select("src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("contribution"))
    r = ranks.select(F.col("node").alias("src"), "rank")
    return sent.join(r, "src").select(
        "src", "dst", (F.col("rank") / F.col("out_degree")).alias("contribution")
    )


def graph_shape(edges: DataFrame) -> DataFrame:
    """One row: ``edges, distinct_edges, self_loops, nodes, no_in, no_out``.

    Nodes are edge endpoints only.  All counts come from one node table built from the
    collapsed edges, so the job shuffles distinct edges, not raw ones.
    """
    pairs = edge_multiplicity(edges)
    per_src = pairs.groupBy("src").agg(
        F.sum("mult").alias("edges"),
        F.count(F.lit(1)).alias("distinct_edges"),
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("mult")).otherwise(0)).alias("self_loops"),
    )
    as_src = per_src.select(
        F.col("src").alias("node"), "edges", "distinct_edges", "self_loops",
        F.lit(1).alias("has_out"), F.lit(0).alias("has_in"),
    )
    as_dst = pairs.select(
        F.col("dst").alias("node"), F.lit(0).cast("long").alias("edges"),
        F.lit(0).cast("long").alias("distinct_edges"), F.lit(0).cast("long").alias("self_loops"),
        F.lit(0).alias("has_out"), F.lit(1).alias("has_in"),
    )
    nodes = as_src.unionByName(as_dst).groupBy("node").agg(
        F.sum("edges").alias("edges"),
        F.sum("distinct_edges").alias("distinct_edges"),
        F.sum("self_loops").alias("self_loops"),
        F.max("has_out").alias("has_out"),
        F.max("has_in").alias("has_in"),
    )
    return nodes.agg(
        F.coalesce(F.sum("edges"), F.lit(0)).cast("long").alias("edges"),
        F.coalesce(F.sum("distinct_edges"), F.lit(0)).cast("long").alias("distinct_edges"),
        F.coalesce(F.sum("self_loops"), F.lit(0)).cast("long").alias("self_loops"),
        F.count(F.lit(1)).alias("nodes"),
        F.count(F.when(F.col("has_in") == 0, 1)).alias("no_in"),
        F.count(F.when(F.col("has_out") == 0, 1)).alias("no_out"),
    )


def dead_ends(edges: DataFrame) -> DataFrame:
    """``(node, in_edges)`` for nodes that receive edges but send none."""
    incoming = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_edges"))
    sources = edges.select(F.col("src").alias("node")).distinct()
    return incoming.join(sources, "node", "left_anti")


def node_hash(seed: int, node: str) -> Column:
    """A 64-bit number for a node; another seed gives other numbers."""
    return F.xxhash64(F.lit(seed), F.col(node))


class NodeNumbers:
    """Numbers in place of the text ids of a graph's nodes, for loops that move them many times.

    A node's number is a hash of its text, so no lookup is needed to find it.  Hashes are taken
    with the first seed that gives every node a number of its own, which is checked.

    ``edges`` are the distinct numbered edges ``(src, dst, mult)``, ``mult`` being their repeats
    or the sum of their ``size_col``.
    """

    def __init__(self, edges: DataFrame, size_col: str | None = None):
        size = F.count(F.lit(1)) if size_col is None else F.sum(size_col)
        self._pairs = edges.where(F.col("src").isNotNull()).groupBy("src", "dst").agg(size.alias("mult")).persist(StorageLevel.MEMORY_AND_DISK)
        nodes = self._pairs.select(F.col("src").alias("node")).unionAll(self._pairs.select("dst")).distinct()
        for self.seed in count():
            self._names = nodes.select(node_hash(self.seed, "node").alias("number"), "node").persist(StorageLevel.MEMORY_AND_DISK)
            if self._names.groupBy("number").count().where("count > 1").isEmpty():
                break
            self._names.unpersist()
        self.edges = self._pairs.select(self.number("src").alias("src"), self.number("dst").alias("dst"), "mult")

    def number(self, node: str) -> Column:
        """The number of the node in a text column."""
        return node_hash(self.seed, node)

    def named(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the text of each node in place of its number in column ``node``."""
        numbered = rows.withColumnRenamed("node", "number")
        return numbered.join(self._names, "number").select("node", *[c for c in rows.columns if c != "node"])

    def release_edges(self) -> None:
        """Free the edges once they have been copied."""
        self._pairs.unpersist()

    def release(self) -> None:
        self._pairs.unpersist()
        self._names.unpersist()
