"""Connected components of an undirected graph given as a table of edges.

Each round makes every node point at the smallest node it can see, first from the larger
neighbours and then from the smaller ones, so that chains halve in length and the graph
turns into stars around the smallest node of each component.  A node's neighbours are
only ever reduced to their minimum, never collected, so a hub costs no memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfit.session import checkpointed


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges, to see whether a round changed them."""
    mixed = F.xxhash64("hi", "lo")
    return tuple(edges.agg(F.count("*"), F.sum(F.shiftright(mixed, 20)), F.bit_xor(mixed)).first())


def _closer(stars: DataFrame) -> DataFrame:
    """One round: links ``(hi, lo)`` of the same components, with ``lo`` nearer to the smallest node."""
    least = stars.groupBy("hi").agg(F.min("lo").alias("least"))
    larger = stars.join(least.withColumnRenamed("hi", "lo"), "lo", "left").select("hi", F.coalesce("least", "lo").alias("lo"))
    root = larger.groupBy("hi").agg(F.min("lo").alias("root"))
    # Both ends of a link go to the root.  A union of two selections would run the joins once for each.
    joined = larger.join(root, "hi").select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("root").alias("lo"))
    return joined.where(F.col("hi") != F.col("lo")).distinct()


def connected_components(edges: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node.

    ``component`` is the smallest node reachable.  Edges may repeat and point either way;
    self-loops and edges with a NULL end are ignored, so a node that has nothing else is
    not in the result.
    """
    a, b = F.col(left), F.col(right)
    stars = checkpointed(
        edges.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    )
    before = _state(stars)
    while before[0]:
        stars = checkpointed(_closer(stars))
        after = _state(stars)
        if after == before:
            break
        before = after
    members = stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return members.unionAll(stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
