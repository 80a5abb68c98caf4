"""Shortest paths between all pairs of nodes of a graph whose nodes are few, such as airports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfit.session import bounded_broadcast, checkpointed

# Lengths that differ by less than this, relatively, count as equal.
EQUAL = 1e-9


def shortest_paths(edges: DataFrame) -> DataFrame:
    """``(src, dst, distance, hops)`` for every ordered pair of different nodes joined by a path.

    ``edges`` are ``(src, dst, distance)`` with distances above 0; of parallel ones the shortest
    counts.  ``hops`` is the fewest edges of a path of that length.  Round k extends the paths that
    round k - 1 made shorter by one edge, so the work ends with the longest useful path.
    """
    ways = checkpointed(edges.where("src <> dst").groupBy("src", "dst").agg(F.min("distance").alias("distance")))
    further, _ = bounded_broadcast(ways.select(F.col("src").alias("via"), F.col("dst").alias("end"), F.col("distance").alias("step")))
    known, hops = checkpointed(ways.withColumn("hops", F.lit(1))), 1
    while not known.where(F.col("hops") == hops).isEmpty():
        hops += 1
        longer = (
            known.where(F.col("hops") == hops - 1)
            .join(further, F.col("dst") == F.col("via"))
            .where("src <> end")
            .groupBy("src", F.col("end").alias("dst"))
            .agg(F.min(F.col("distance") + F.col("step")).alias("found"))
        )
        shorter = F.col("distance").isNull() | (F.col("found") < F.col("distance") * (1 - EQUAL))
        known = checkpointed(
            known.join(longer, ["src", "dst"], "full").select(
                "src", "dst",
                F.when(shorter, F.col("found")).otherwise(F.col("distance")).alias("distance"),
                F.when(shorter, F.lit(hops)).otherwise(F.col("hops")).alias("hops"),
            )
        )
    return known
