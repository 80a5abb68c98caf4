"""PageRank with the project's semantics, as a driver loop of DataFrame rounds.

With ``E`` the edge multiset and ``deg(u)`` the number of edges leaving ``u``::

    r_0(u)     = 1                                 for each edge source u
    r_{k+1}(v) = (1 - d) + d * sum r_k(u) / deg(u)  over edges (u, v) whose u was ranked

A node that receives nothing in a round has no row from then on (it stops sending),
dead ends leak rank, ranks are never normalised, and duplicate edges count.

Execution plan per round: the distinct weighted edges ``(src, dst, weight)`` are built
once and persisted; each round joins them with the current ranks on ``src`` and sums
``rank * weight`` per ``dst`` (partial aggregation on the map side, so a node that
receives a third of all edges costs one row per task before the shuffle).  Two join
plans are available:

* ``partitioned`` (the default): the edges are hash-partitioned on ``src`` once and
  cached, and the ranks come out of the previous round's aggregation partitioned the
  same way, so the join needs no exchange and each round shuffles only the partially
  aggregated contributions.  Hot sources are split off (see ``PageRankPlan``).
* ``broadcast``: the ranks (at most one row per node) are broadcast each round, so
  the edge table keeps whatever even layout it has.  Used only when the node count is
  below a bound checked before the loop; otherwise the partitioned plan runs.

Nodes that are texts are replaced by 64-bit numbers before the loop and named again after
it: a round then joins, groups and shuffles 16 bytes for each contribution, whatever the
length of the ids.

A single graph of text nodes runs in blocks of links instead (``link_blocks``), where a round
shuffles 8 bytes for each node that a block links to.  Graphs with a source too large for a
block, weighted edges or grouping columns take the plans above.

The loop cuts its lineage with reliable checkpoints every ``checkpoint_every`` rounds,
so the plan does not grow with the number of rounds and an executor loss costs at most
that many rounds of recomputation.
"""

from __future__ import annotations

import math
import uuid
from decimal import Decimal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rankfit.operators.graph import NodeNumbers, weighted_edges
from rankfit.operators.link_blocks import LinkBlocks
from rankfit.session import DEFAULT_BROADCAST_MAX_ROWS, checkpointed, loop_session

DAMPING = 0.85
ROUNDS = 50


def initial_ranks(edges: DataFrame, graph_cols: Sequence[str] = ()) -> DataFrame:
    """``(graph_cols.., node, rank)``: rank 1.0 for every distinct edge source."""
    return edges.select(*graph_cols, F.col("src").alias("node")).distinct().withColumn(
        "rank", F.lit(1.0)
    )


def rank_update(contributions: DataFrame, damping: float = DAMPING, graph_cols: Sequence[str] = ()) -> DataFrame:
    """``(graph_cols.., node, rank)``: ``(1 - d) + d * sum(contribution)`` per destination."""
    base = float(Decimal(1) - Decimal(repr(float(damping))))
    return contributions.groupBy(*graph_cols, F.col("dst").alias("node")).agg(
        (F.lit(base) + F.lit(float(damping)) * F.sum("contribution")).alias("rank")
    )


ROWS_PER_PARTITION = 1_000_000
# A source with more distinct out-edges than this (or than one partition's share of all
# edges, if larger) is handled as a hot key.
HOT_SOURCE_MIN_EDGES = 100_000


class PageRankPlan:
    """The prepared edges of one PageRank run and the round function over them.

    Building the plan runs a few jobs under the caller's settings (AQE and skew-join
    handling on): the weighted edges are materialised in memory and disk and counted,
    and the nodes are counted to choose the join plan and the shuffle width.

    In the ``partitioned`` plan a source whose distinct out-edges exceed a fair share
    of a partition is *hot*.  Hot sources are few (at most one per partition's worth of
    edges), so their edges stay spread evenly and their ranks are broadcast each round,
    while all other edges are co-partitioned with the ranks on ``src``.  No task then
    holds more than about one partition's share of edges, however skewed the graph.
    """

    def __init__(
        self,
        edges: DataFrame,
        graph_cols: Sequence[str] = (),
        damping: float = DAMPING,
        strategy: str = "auto",
        broadcast_max_nodes: int = DEFAULT_BROADCAST_MAX_ROWS,
        num_partitions: int | None = None,
        size_col: str | None = None,
    ):
        if strategy not in ("auto", "broadcast", "partitioned"):
            raise ValueError(f"unknown strategy {strategy!r}")
        self.graph_cols = list(graph_cols)
        self.keys = [*self.graph_cols, "src"]
        self.damping = float(damping)
        # The constant term 1 - d, computed in decimal so that d = 0.85 gives exactly 0.15.
        self.base = float(Decimal(1) - Decimal(repr(self.damping)))
        self.spark = edges.sparkSession
        self._cached: list[DataFrame] = []
        weighted = self._keep(self._marked(weighted_edges(edges, self.graph_cols, size_col)))
        self.edge_rows = weighted.count()
        # About ROWS_PER_PARTITION weighted edges per task, in two partitions at least: with
        # one, Spark reports the cached layout as a single partition and re-shuffles the
        # edges every round.
        self.partitions = num_partitions or max(2, math.ceil(self.edge_rows / ROWS_PER_PARTITION))
        if strategy == "auto":
            strategy = "partitioned"
        if strategy == "broadcast":
            # Ranks hold at most one row per node: check the bound before choosing to
            # broadcast them every round.
            nodes = (
                weighted.select(*self.graph_cols, F.col("src").alias("node"))
                .unionByName(weighted.select(*self.graph_cols, F.col("dst").alias("node")))
                .distinct()
                .count()
            )
            if nodes > broadcast_max_nodes:
                strategy = "partitioned"
        self.strategy = strategy
        self.edges = weighted
        self.hot_edges: DataFrame | None = None
        self.hot_sources: DataFrame | None = None
        if strategy == "partitioned":
            self._split_hot_sources(weighted)
        self.loop = loop_session(self.spark, self.partitions)

    def _keep(self, df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(df)
        return df

    def _marked(self, weighted: DataFrame) -> DataFrame:
        """The edges with a column ``onward``: whether their end has edges of its own.

        What a dead end receives goes no further, so only rounds whose ranks are read need it.
        """
        sources = weighted.select(*self.graph_cols, F.col("src").alias("dst")).distinct().withColumn("sends", F.lit(True))
        ends = weighted.join(sources, [*self.graph_cols, "dst"], "left")
        return ends.select(*self.keys, "dst", "weight", F.col("sends").isNotNull().alias("onward"))

    def _split_hot_sources(self, weighted: DataFrame) -> None:
        threshold = max(HOT_SOURCE_MIN_EDGES, math.ceil(self.edge_rows / self.partitions))
        hot = self._keep(
            weighted.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > threshold).select(*self.keys)
        )
        others = weighted
        hot_count = hot.count()  # at most edge_rows / threshold <= partitions rows
        if hot_count:
            self.hot_sources = F.broadcast(hot)
            self.hot_edges = self._keep(weighted.join(self.hot_sources, self.keys, "left_semi"))
            self.hot_edges.count()
            others = weighted.join(self.hot_sources, self.keys, "left_anti")
        # Co-locate each remaining source's edges with its rank: the per-round join
        # then needs no exchange on either side.
        spread = self._keep(others.repartition(self.partitions, *self.keys))
        spread.count()
        weighted.unpersist()
        self.edges = spread

    def seed(self) -> DataFrame:
        views = self._views()
        seeds = initial_ranks(self.loop.table(views["edges"]), self.graph_cols)
        if self.hot_edges is not None:
            seeds = seeds.unionByName(initial_ranks(self.loop.table(views["hot"]), self.graph_cols))
        return seeds

    def _views(self) -> dict[str, str]:
        """Views of the prepared edges that the loop's session can see, registered once per plan."""
        if not hasattr(self, "_view_names"):
            tag = uuid.uuid4().hex[:12]
            shared = {"edges": self.edges}
            if self.hot_edges is not None:
                shared |= {"hot": self.hot_edges, "hot_sources": self.hot_sources}
            for name, df in shared.items():
                df.createGlobalTempView(f"rankfit_{name}_{tag}")
            self._view_names = {name: f"global_temp.rankfit_{name}_{tag}" for name in shared}
        return self._view_names

    def step(self, ranks: DataFrame, onward: bool = False) -> DataFrame:
        """One round: ranks of round k to ranks of round k + 1.

        With ``onward`` dead ends are left out, which changes no other rank of later rounds.

        The round is one SQL statement over temporary views: it is planned the same way
        as the equivalent DataFrame calls but costs a single analysis per round.  In the
        partitioned plan both join sides are hash-partitioned on the key already, so the
        shuffled hash join needs no exchange; the hint also keeps the planner from
        broadcasting a side it merely estimates to be small.
        """
        views = self._views()
        prev = f"rankfit_ranks_{uuid.uuid4().hex[:12]}"
        ranks.createOrReplaceTempView(prev)
        g = [f"`{c}`" for c in self.graph_cols]
        on = " AND ".join([f"e.{c} = r.{c}" for c in g] + ["e.src = r.node"])
        keys_e = "".join(f"e.{c}, " for c in g)
        keys = "".join(f"{c}, " for c in g)
        where = " WHERE e.onward" if onward else ""
        hint = "BROADCAST(r)" if self.strategy == "broadcast" else "SHUFFLE_HASH(r)"
        parts = [
            f"SELECT /*+ {hint} */ {keys_e}e.dst, r.rank * e.weight AS contribution "
            f"FROM {views['edges']} e JOIN {prev} r ON {on}{where}"
        ]
        if self.hot_edges is not None:
            semi = " AND ".join([f"h.{c} = s.{c}" for c in g] + ["h.node = s.src"])
            parts.append(
                f"SELECT /*+ BROADCAST(r) */ {keys_e}e.dst, r.rank * e.weight AS contribution "
                f"FROM {views['hot']} e JOIN (SELECT /*+ BROADCAST(s) */ h.* FROM {prev} h "
                f"LEFT SEMI JOIN {views['hot_sources']} s ON {semi}) r ON {on}{where}"
            )
        body = " UNION ALL ".join(parts)
        sql = (
            f"SELECT {keys}dst AS node, {self.base!r}D + {self.damping!r}D * sum(contribution) AS rank "
            f"FROM ({body}) c GROUP BY {keys}dst"
        )
        try:
            return self.loop.sql(sql)
        finally:
            self.loop.catalog.dropTempView(prev)

    def result(self, ranks: DataFrame) -> DataFrame:
        """Materialised ranks of the loop as a DataFrame of the caller's session."""
        name = f"rankfit_result_{uuid.uuid4().hex[:12]}"
        ranks.createGlobalTempView(name)
        try:
            return self.spark.table(f"global_temp.{name}")
        finally:
            self.spark.catalog.dropGlobalTempView(name)

    def release(self) -> None:
        for name in getattr(self, "_view_names", {}).values():
            self.spark.catalog.dropGlobalTempView(name.removeprefix("global_temp."))
        for df in self._cached:
            df.unpersist()


def run_rounds(
    plan: PageRankPlan,
    ranks: DataFrame,
    start_round: int,
    end_round: int,
    checkpoint_every: int = 5,
    on_round: Callable[[int, DataFrame], None] | None = None,
) -> DataFrame:
    """Advance ``ranks`` (the ranks after ``start_round``) to round ``end_round``.

    ``on_round(k, ranks)`` sees every round's ranks; it runs after the checkpoint of
    that round when there is one.
    """
    if checkpoint_every < 1:
        raise ValueError("checkpoint_every must be at least 1")
    if plan.hot_edges is not None:
        # With hot sources each round reads the previous ranks twice; materialising
        # every round keeps the plan from doubling in size round after round.
        checkpoint_every = 1
    for k in range(start_round + 1, end_round + 1):
        ranks = plan.step(ranks, onward=on_round is None and k < end_round)
        if (k - start_round) % checkpoint_every == 0 or k == end_round:
            ranks = checkpointed(ranks)
        if on_round is not None:
            on_round(k, ranks)
    return ranks


@contextmanager
def blocked(edges: DataFrame, damping: float, strategy: str = "auto", size_col: str | None = None) -> Iterator[tuple[LinkBlocks, NodeNumbers] | None]:
    """The links of a single graph of text nodes in blocks, or None where they don't suit the run."""
    texts = edges.schema["src"].dataType == edges.schema["dst"].dataType == StringType()
    if not texts or strategy == "broadcast" or size_col is not None or not 0 <= damping < 1:
        yield None
        return
    numbers = NodeNumbers(edges)
    links = None
    try:
        links = LinkBlocks(numbers.edges, float(damping), float(Decimal(1) - Decimal(repr(float(damping)))))
        numbers.release_edges()
        yield (links, numbers) if links.fits else None
    finally:
        if links:
            links.release()
        numbers.release()


def _named_blocks(links: LinkBlocks, numbers: NodeNumbers, ranks: DataFrame) -> DataFrame:
    """Ranks by block as a materialised table of the caller's session, with the nodes' own ids."""
    return checkpointed(numbers.named(links.ranked(ranks)))


@contextmanager
def prepared(
    edges: DataFrame,
    graph_cols: Sequence[str] = (),
    damping: float = DAMPING,
    strategy: str = "auto",
    broadcast_max_nodes: int = DEFAULT_BROADCAST_MAX_ROWS,
    num_partitions: int | None = None,
    size_col: str | None = None,
) -> Iterator[tuple[PageRankPlan, NodeNumbers | None]]:
    """The plan of a run, over numbered nodes if those of a single graph are texts."""
    numbers = None
    if not graph_cols and edges.schema["src"].dataType == edges.schema["dst"].dataType == StringType():
        numbers = NodeNumbers(edges, size_col)
        edges, size_col = numbers.edges, "mult"
    plan = None
    try:
        plan = PageRankPlan(edges, graph_cols, damping, strategy, broadcast_max_nodes, num_partitions, size_col)
        if numbers and plan.strategy == "partitioned":
            numbers.release_edges()
        yield plan, numbers
    finally:
        if plan:
            plan.release()
        if numbers:
            numbers.release()


def named(plan: PageRankPlan, numbers: NodeNumbers | None, ranks: DataFrame) -> DataFrame:
    """Materialised ranks of the loop for the caller's session, with the nodes' own ids."""
    ranks = plan.result(ranks)
    return numbers.named(ranks) if numbers else ranks


def _final(plan: PageRankPlan, numbers: NodeNumbers | None, ranks: DataFrame) -> DataFrame:
    ranks = named(plan, numbers, ranks)
    return checkpointed(ranks) if numbers else ranks


def pagerank(
    edges: DataFrame,
    iterations: int = ROUNDS,
    damping: float = DAMPING,
    graph_cols: Sequence[str] = (),
    strategy: str = "auto",
    checkpoint_every: int = 5,
    broadcast_max_nodes: int = DEFAULT_BROADCAST_MAX_ROWS,
    num_partitions: int | None = None,
    on_round: Callable[[int, DataFrame], None] | None = None,
    size_col: str | None = None,
) -> DataFrame:
    """``(graph_cols.., node, rank)`` after ``iterations`` rounds over the edge table
    ``(graph_cols.., src, dst)``.

    Each distinct value of ``graph_cols`` is an independent graph; all of them advance
    together in one loop.  A node shares its rank evenly among its edges, or in proportion
    to their ``size_col`` where one is given.  The result is materialised in the checkpoint
    folder.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    if checkpoint_every < 1:
        raise ValueError("checkpoint_every must be at least 1")
    if not graph_cols and on_round is None and num_partitions is None:
        with blocked(edges, damping, strategy, size_col) as found:
            if found:
                links, numbers = found
                ranks = links.first()
                for k in range(0, iterations, checkpoint_every):
                    rounds = min(checkpoint_every, iterations - k)
                    ranks = links.advance(ranks, rounds, read=k + rounds == iterations)
                return _named_blocks(links, numbers, ranks)
    with prepared(edges, graph_cols, damping, strategy, broadcast_max_nodes, num_partitions, size_col) as (plan, numbers):
        ranks, see = plan.seed(), None
        if on_round is not None:

            def see(k: int, now: DataFrame) -> None:
                on_round(k, named(plan, numbers, now))

            ranks = checkpointed(ranks)
            see(0, ranks)
        return _final(plan, numbers, run_rounds(plan, ranks, 0, iterations, checkpoint_every, see))


def round_summaries(
    edges: DataFrame,
    iterations: int = ROUNDS,
    damping: float = DAMPING,
    strategy: str = "auto",
) -> tuple[DataFrame, list[tuple[int, int, float | None, float | None]]]:
    """Final ranks plus ``(round, nodes, rank_sum, max_rank)`` for rounds 0..iterations.

    Rounds are checkpointed one by one so each summary scans a materialised table.
    """
    rows: list[tuple[int, int, float | None, float | None]] = []

    def summarise(k: int, ranks: DataFrame) -> None:
        r = ranks.agg(F.count(F.lit(1)), F.sum("rank"), F.max("rank")).first()
        rows.append((k, int(r[0]), r[1], r[2]))

    with blocked(edges, damping, strategy) as found:
        if found:
            links, numbers = found
            ranks = links.first()
            summarise(0, links.ranked(ranks))
            for k in range(1, iterations + 1):
                ranks = links.advance(ranks, 1)
                summarise(k, links.ranked(ranks))
            return _named_blocks(links, numbers, ranks), rows
    with prepared(edges, (), damping, strategy) as (plan, numbers):
        ranks = checkpointed(plan.seed())
        summarise(0, ranks)
        ranks = run_rounds(plan, ranks, 0, iterations, checkpoint_every=1, on_round=summarise)
        return _final(plan, numbers, ranks), rows


def pagerank_until_converged(
    edges: DataFrame,
    tolerance: float = 1e-9,
    damping: float = DAMPING,
    strategy: str = "auto",
) -> tuple[DataFrame, int]:
    """Run rounds until no rank moves by more than ``tolerance`` of itself and the ranked
    node set stops changing; returns ``(ranks, rounds)``.

    Every run settles: the ranked set only shrinks, and once it is stable each round damps
    all changes by ``damping``, which must be below 1.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    with blocked(edges, damping, strategy) as found:
        if found:
            links, numbers = found
            ranks, rounds = _settle(links.first(), tolerance, lambda ranks, rounds: _advanced(links, ranks, rounds))
            return _named_blocks(links, numbers, ranks), rounds
    with prepared(edges, (), damping, strategy) as (plan, numbers):
        ranks, rounds = _converge(plan, tolerance)
        return _final(plan, numbers, ranks), rounds


# Rounds between two looks at how far the ranks still move.
ROUNDS_PER_LOOK = 5


def _change(old: DataFrame, new: DataFrame) -> float:
    """The largest change of a rank from one round to the next, as a share of the new rank.

    A node that appears or disappears counts as an infinite change.
    """
    moved = F.abs(F.col("rank") - F.col("old")) / F.col("rank")
    lone = F.col("rank").isNull() | F.col("old").isNull()
    both = new.join(old.select("node", F.col("rank").alias("old")).hint("shuffle_hash"), "node", "full_outer")
    return both.agg(F.max(F.when(lone, F.lit(float("inf"))).otherwise(moved))).first()[0] or 0.0


def _advanced(links: LinkBlocks, ranks: DataFrame, rounds: int) -> tuple[DataFrame, float]:
    ranks = links.advance(ranks, rounds)
    return ranks, ranks.agg(F.max("change")).first()[0] or 0.0


def _converge(plan: PageRankPlan, tolerance: float) -> tuple[DataFrame, int]:
    def advance(ranks: DataFrame, rounds: int) -> tuple[DataFrame, float]:
        before = run_rounds(plan, ranks, 0, rounds - 1, ROUNDS_PER_LOOK)
        after = checkpointed(plan.step(before))
        return after, _change(before, after)

    return _settle(checkpointed(plan.seed()), tolerance, advance)


def _settle(
    start: DataFrame, tolerance: float, advance: Callable[[DataFrame, int], tuple[DataFrame, float]]
) -> tuple[DataFrame, int]:
    """The ranks of the first round that changes none by more than ``tolerance``, and its number.

    ``advance(ranks, rounds)`` gives the ranks so many rounds later and the change of the last one.
    The largest relative change never grows from one round to the next, as a rank is a constant
    plus a weighted sum of earlier ones.  So it is enough to look at every few rounds, and to go
    through the last few one by one once the ranks have settled.
    """
    done = 0
    while True:
        ranks, change = advance(start, ROUNDS_PER_LOOK)
        if change <= tolerance:
            break
        start, done = ranks, done + ROUNDS_PER_LOOK
    for k in range(done + 1, done + ROUNDS_PER_LOOK):
        start, change = advance(start, 1)
        if change <= tolerance:
            return start, k
    return ranks, done + ROUNDS_PER_LOOK
