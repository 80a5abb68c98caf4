"""Communities of a weighted graph: groups with many links within and few between them.

Groups are rated by their modularity, the share of links that lie within groups minus the share
expected if the same link ends were joined at random.  Every node starts alone.  First, pairs of
groups that are each other's best partner merge, many pairs at a time, until no merger helps.
Then single nodes move to the group that suits them best, a quarter of them at a time, because
neighbours that move at once would chase each other.

Each step is a join of the links with the nodes' present groups and a grouped sum.  Only the
groups, one row per node, change from step to step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfit.session import stored

SHIFTS = 4


def _grouped_links(links: DataFrame, members: DataFrame) -> DataFrame:
    """The links with the group of either end, ``a`` and ``b``, and the link ends these groups have."""
    near = members.select("node", "ends", F.col("community").alias("a"), F.col("total").alias("total_a"))
    far = members.select(F.col("node").alias("other"), F.col("community").alias("b"), F.col("total").alias("total_b"))
    return links.join(near, "node").join(far, "other")


def _merge(links: DataFrame, members: DataFrame, ends: float) -> DataFrame:
    """Merge all pairs of groups that are each other's best partner."""
    between = _grouped_links(links, members).where("a <> b").groupBy("a", "b", "total_a", "total_b").agg(F.sum("n").alias("n"))
    size = F.col("total_a") * F.col("total_b")
    gain = F.col("n") - size / ends
    # Relative to the groups' sizes, or one large group would be everybody's best partner.
    offer = F.struct(
        (gain / F.sqrt(size)).alias("gain"),
        F.least("a", "b").alias("low"),
        F.greatest("a", "b").alias("high"),
        (F.col("total_a") + F.col("total_b")).alias("together"),
    )
    best = between.where(gain > 0).groupBy("a").agg(F.max(offer).alias("best")).select("best.*")
    agreed = best.groupBy("low", "high", "together").count().where("count = 2")
    merged = agreed.select(F.explode(F.array("low", "high")).alias("community"), F.col("low").alias("into"), "together")
    return members.join(merged, "community", "left").select(
        "node", "ends", F.coalesce("into", "community").alias("community"), F.coalesce("together", "total").alias("total")
    )


def _move(links: DataFrame, members: DataFrame, ends: float, shift: int) -> DataFrame:
    """Move the nodes of one shift to the group that gains most by them, if their own gains less."""
    on_shift = links.where(F.pmod(F.xxhash64("node"), F.lit(SHIFTS)) == shift)
    ways = _grouped_links(on_shift, members).groupBy("node", "ends", "a", "total_a", "b", "total_b").agg(F.sum("n").alias("n"))
    own = F.col("a") == F.col("b")
    gain = F.col("n") - F.col("ends") * F.col("total_b") / ends
    moves = ways.groupBy("node").agg(
        F.max(F.when(~own, F.struct(gain.alias("gain"), F.col("b").alias("into")))).alias("best"),
        (F.coalesce(F.max(F.when(own, F.col("n"))), F.lit(0)) - F.first(F.col("ends") * (F.col("total_a") - F.col("ends"))) / ends).alias("stay"),
    ).where(F.col("best.gain") > F.col("stay") + 1e-9)
    moved = members.join(moves.select("node", "best.into"), "node", "left").select(
        "node", "ends", F.coalesce("into", "community").alias("community")
    )
    totals = moved.groupBy("community").agg(F.sum("ends").alias("total"))
    return moved.join(totals, "community").select("node", "ends", "community", "total")


def modularity(links: DataFrame, members: DataFrame, ends: float) -> float:
    """The modularity of the present groups."""
    within = _grouped_links(links, members).where("a = b").agg(F.sum("n")).first()[0] or 0
    return within / ends - members.agg(F.sum(F.col("ends") * F.col("total"))).first()[0] / ends**2


def communities(edges: DataFrame, rounds: int = 5) -> DataFrame:
    """``(node, community)``: the group of every node of ``edges (src, dst)``, named by its smallest node.

    Repeated edges weigh more, their direction does not matter, and loops and edges without an
    end are ignored.  In each of at most ``rounds`` rounds every node may move once; the rounds end
    as soon as one brings nothing, and its moves are dropped.
    """
    pairs = edges.where("src <> dst").groupBy(F.least("src", "dst").alias("node"), F.greatest("src", "dst").alias("other")).agg(F.count("*").alias("n"))
    links = stored(pairs.unionAll(pairs.select("other", "node", "n")), "traffic")
    ends = float(links.agg(F.sum("n")).first()[0] or 0)
    alone = links.groupBy("node").agg(F.sum("n").cast("double").alias("ends"))
    members = stored(alone.select("node", "ends", F.col("node").alias("community"), F.col("ends").alias("total")), "alone")
    before, groups = None, members.count()
    while groups != before:
        members = stored(_merge(links, members, ends), "merged")
        before, groups = groups, members.select("community").distinct().count()
    best = modularity(links, members, ends) if groups else 0.0
    for _ in range(rounds if groups else 0):
        moved = members
        for shift in range(SHIFTS):
            moved = stored(_move(links, moved, ends, shift), "moved")
        reached = modularity(links, moved, ends)
        if reached <= best + 1e-9:
            break
        members, best = moved, reached
    names = members.groupBy("community").agg(F.min("node").alias("name"))
    return members.join(names, "community").select("node", F.col("name").alias("community"))
