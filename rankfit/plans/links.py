"""Jobs over the crawled link graph (``link_lists``): graph shape, PageRank and reports.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; ``tables_dir`` holds
``link_lists.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfit.operators import graph
from rankfit.operators.components import connected_components
from rankfit.operators.pagerank import (
    DAMPING,
    ROUNDS,
    pagerank as run_pagerank,
    pagerank_until_converged as run_until_converged,
    rank_update as sum_contributions,
    round_summaries,
)
from rankfit.operators.reach import estimate_reach, strong_components
from rankfit.operators.resumable import resumable_pagerank
from rankfit.plans.reference_sql import pagerank_sql
from rankfit.session import checkpointed, table, work_path
from rankfit.sources.links import link_edges, link_nodes


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "link_lists")


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return link_edges(_links(spark, tables_dir))


def edges_from_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``(src, dst)`` row per link of every fetched page."""
    return _edges(spark, tables_dir)


def build_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sorted neighbour list per page with at least one link, duplicates kept."""
    return graph.build_adjacency(_edges(spark, tables_dir))


def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links leaving each page, duplicates and self-links included."""
    return graph.out_degree(_edges(spark, tables_dir))


def initial_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank 1.0 for every distinct fetched page, whatever its list holds."""
    return _links(spark, tables_dir).select(F.col("src").alias("node")).distinct().withColumn(
        "rank", F.lit(1.0)
    )


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First message pass from rank 1.0: ``1 / out_degree`` along every link."""
    return graph.rank_contributions(_edges(spark, tables_dir))


def rank_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after summing the first pass's contributions per target."""
    return sum_contributions(graph.rank_contributions(_edges(spark, tables_dir)))


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after 50 rounds; pages that stop receiving rank drop out."""
    return run_pagerank(_edges(spark, tables_dir), ROUNDS)


def pagerank_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50-round ranking with links hash-partitioned on the source and cached once."""
    return run_pagerank(_edges(spark, tables_dir), ROUNDS, strategy="partitioned")


def pagerank_one_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after a single round."""
    return run_pagerank(_edges(spark, tables_dir), 1)


def pagerank_round_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round 0..50: ranked nodes, total rank and largest rank."""
    _, rows = round_summaries(_edges(spark, tables_dir), ROUNDS)
    return spark.createDataFrame(
        [(k, n, float(s) if s is not None else 0.0, m) for k, n, s, m in rows],
        "round int, nodes bigint, rank_sum double, max_rank double",
    )


def pagerank_resumable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50-round ranking run with its state saved every 10 rounds in a fresh folder."""
    base = work_path(spark, "pagerank-resumable")
    return resumable_pagerank(
        _edges(spark, tables_dir), f"{base}/state", f"{base}/ranks", iterations=ROUNDS, save_every=10
    )


def top_ranked_pages(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked pages after 50 rounds, ties broken by page id."""
    ranks = run_pagerank(_edges(spark, tables_dir), ROUNDS)
    return top_k(ranks, k, "node")


def top_k(ranks: DataFrame, k: int, key: str) -> DataFrame:
    """``(position, key, rank)`` for the ``k`` best ranks (distributed top-k, then a
    window over the ``k`` survivors only)."""
    order = [F.col("rank").desc(), F.col(key).asc()]
    best = ranks.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), key, "rank"
    )


def unranked_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages in the link graph (fetched or linked) that hold no rank after 50 rounds."""
    links = _links(spark, tables_dir)
    ranks = run_pagerank(link_edges(links), ROUNDS)
    return link_nodes(links).join(ranks.select("node"), "node", "left_anti")


def dead_end_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that receive links but send none, with their incoming link count."""
    return graph.dead_ends(_edges(spark, tables_dir))


def graph_shape_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges, distinct edges, self-loops, nodes and nodes without in- or out-edges."""
    return graph.graph_shape(_edges(spark, tables_dir))


def approx_node_count(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of distinct pages (sources and targets) and of sources.

    Sketches merge on the map side, so the job is one narrow pass plus a tiny shuffle.
    """
    links = _links(spark, tables_dir)
    ids = links.select(
        F.col("src").alias("node"), F.lit(True).alias("is_src")
    ).unionByName(link_edges(links).select(F.col("dst").alias("node"), F.lit(False).alias("is_src")))
    return ids.agg(
        F.approx_count_distinct("node", rsd).alias("nodes"),
        F.approx_count_distinct(F.when(F.col("is_src"), F.col("node")), rsd).alias("sources"),
    )


def approx_rank_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate rank quartiles and 99th percentile after 50 rounds."""
    qs = [0.25, 0.5, 0.75, 0.99]
    ranks = run_pagerank(_edges(spark, tables_dir), ROUNDS)
    values = ranks.agg(F.percentile_approx("rank", qs, accuracy).alias("v"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("rank_at_q"))).alias("p")
    ).select(F.col("p.q").alias("q"), F.col("p.rank_at_q").alias("rank_at_q"))


def pagerank_until_converged(spark: SparkSession, tables_dir: str, tolerance: float = 1e-9) -> DataFrame:
    """Ranks once no rank moves by more than ``tolerance`` of itself between rounds, with the
    number of rounds that took."""
    ranks, rounds = run_until_converged(_edges(spark, tables_dir), tolerance)
    return ranks.select("node", "rank", F.lit(rounds).alias("rounds"))


def page_rank_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each page's rank after 50 rounds comes from: the number of pages that sent to it in
    the last round, the one that sent the most, and its share of the whole."""
    edges = _edges(spark, tables_dir)
    before = run_pagerank(edges, ROUNDS - 1).withColumnRenamed("node", "src")
    sent = graph.weighted_edges(edges).join(before, "src").select(
        "src", F.col("dst").alias("node"), (F.col("rank") * F.col("weight")).alias("sent")
    )
    received = sent.groupBy("node").agg(
        F.sum("sent").alias("received"), F.count(F.lit(1)).alias("sources"), F.max(F.struct("sent", "src")).alias("top")
    )
    return received.select(
        "node",
        (F.lit(0.15) + F.lit(DAMPING) * F.col("received")).alias("rank"),
        "sources",
        F.col("top.src").alias("top_source"),
        (F.col("top.sent") / F.col("received")).alias("top_share"),
    )


def link_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The separate islands of the link graph: each page with the smallest page id of its
    island and the island's number of pages."""
    lists = table(spark, tables_dir, "link_lists")
    linked = connected_components(link_edges(lists))
    sizes = linked.groupBy("component").agg(F.count("*").alias("size"))
    nodes = link_nodes(lists).select("node").where(F.col("node").isNotNull())
    # A page without links to others is an island of its own.
    return nodes.join(linked.join(sizes, "component"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), F.coalesce("size", F.lit(1)).alias("size")
    )


def link_strong_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of pages in which rank can circulate for ever; rank never leaves those that are traps."""
    edges = checkpointed(_edges(spark, tables_dir).distinct())
    members = checkpointed(strong_components(edges))
    target = members.select(F.col("node").alias("dst"), F.col("component").alias("target"))
    leaving = edges.join(members, F.col("src") == F.col("node")).join(target, "dst", "left").where(~F.col("target").eqNullSafe(F.col("component")))
    groups = members.groupBy("component").agg(F.count("*").alias("size"))
    groups = groups.join(leaving.select("component", F.lit(False).alias("trap")).distinct(), "component", "left")
    return members.join(groups, "component").select("node", "component", "size", F.coalesce("trap", F.lit(True)).alias("trap"))


def page_reach_estimate(spark: SparkSession, tables_dir: str, clicks: int = 3) -> DataFrame:
    """About how many pages a reader can get to from each page within ``clicks`` clicks, itself included."""
    links = _links(spark, tables_dir)
    return estimate_reach(link_edges(links), link_nodes(links), clicks).select("node", F.col("reach").alias("pages"))


# -- reference SQL (DuckDB, tables as views) --------------------------------------------

LINK_EDGES_SQL = (
    "SELECT src, dst FROM (SELECT src, unnest(neighbors) AS dst FROM link_lists) WHERE dst IS NOT NULL"
)
EDGES_FROM_ADJACENCY_SQL = LINK_EDGES_SQL
BUILD_ADJACENCY_SQL = f"SELECT src, list_sort(list(dst)) AS neighbors FROM ({LINK_EDGES_SQL}) GROUP BY src"
OUT_DEGREE_SQL = f"SELECT src, count(*) AS out_degree FROM ({LINK_EDGES_SQL}) GROUP BY src"
INITIAL_RANKS_SQL = "SELECT DISTINCT src AS node, 1.0::DOUBLE AS rank FROM link_lists"
RANK_CONTRIBUTIONS_SQL = f"""
WITH e AS ({LINK_EDGES_SQL}), d AS (SELECT src, count(*) AS deg FROM e GROUP BY src)
SELECT e.src, e.dst, 1.0::DOUBLE / d.deg AS contribution FROM e JOIN d USING (src)"""
RANK_UPDATE_SQL = f"""
WITH e AS ({LINK_EDGES_SQL}), d AS (SELECT src, count(*) AS deg FROM e GROUP BY src)
SELECT e.dst AS node, 0.15::DOUBLE + 0.85::DOUBLE * sum(1.0::DOUBLE / d.deg) AS rank
FROM e JOIN d USING (src) GROUP BY e.dst"""
PAGERANK_SQL = pagerank_sql(LINK_EDGES_SQL, ROUNDS)
PAGERANK_ONE_ROUND_SQL = pagerank_sql(LINK_EDGES_SQL, 1)
TOP_RANKED_PAGES_SQL = pagerank_sql(
    LINK_EDGES_SQL, ROUNDS,
    tail="SELECT (row_number() OVER (ORDER BY rank DESC, node))::INT AS position, node, rank "
    "FROM ranks ORDER BY rank DESC, node LIMIT 100",
)
UNRANKED_NODES_SQL = pagerank_sql(
    LINK_EDGES_SQL, ROUNDS,
    tail="SELECT g.node, bool_or(g.is_source) AS is_source FROM ("
    "SELECT src AS node, true AS is_source FROM link_lists UNION ALL SELECT dst, false FROM edges) g "
    "WHERE g.node NOT IN (SELECT node FROM ranks) GROUP BY g.node",
)
DEAD_END_NODES_SQL = f"""
WITH e AS ({LINK_EDGES_SQL})
SELECT dst AS node, count(*) AS in_edges FROM e WHERE dst NOT IN (SELECT src FROM e) GROUP BY dst"""
GRAPH_SHAPE_SUMMARY_SQL = f"""
WITH e AS ({LINK_EDGES_SQL}),
n AS (SELECT src AS node FROM e UNION SELECT dst FROM e)
SELECT (SELECT count(*) FROM e) AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS distinct_edges,
       (SELECT count(*) FROM e WHERE src = dst) AS self_loops,
       (SELECT count(*) FROM n) AS nodes,
       (SELECT count(*) FROM n WHERE node NOT IN (SELECT dst FROM e)) AS no_in,
       (SELECT count(*) FROM n WHERE node NOT IN (SELECT src FROM e)) AS no_out"""
PAGERANK_ROUND_SUMMARY_SQL = pagerank_sql(
    LINK_EDGES_SQL, ROUNDS,
    tail="SELECT r.range::INT AS round, count(w.node) AS nodes, coalesce(sum(w.rank), 0.0) AS rank_sum, "
    "max(w.rank) AS max_rank FROM range(51) r LEFT JOIN walk w ON w.round = r.range GROUP BY r.range",
)
# How much every page sent to every other one in the last round.
LAST_ROUND_SQL = pagerank_sql(
    LINK_EDGES_SQL, ROUNDS,
    tail=f"SELECT w.dst AS node, w.src, r.rank * w.weight AS sent FROM walk r JOIN w ON w.src = r.node WHERE r.round = {ROUNDS - 1}",
)
