"""Shipping-network centrality on the order tables.

Every line item is one edge from its supplier's nation to its customer's nation.  The
graph has few nodes and very many repeated edges; the PageRank engine collapses the
repeats into weighted edges with a map-side partial aggregation before anything else
is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfit.operators.pagerank import ROUNDS, pagerank
from rankfit.plans.reference_sql import pagerank_sql
from rankfit.session import table


def trade_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst)``: supplier nation -> customer nation per line item, ids as text."""
    lineitem = table(spark, tables_dir, "lineitem").select("l_orderkey", "l_suppkey")
    supplier = table(spark, tables_dir, "supplier").select("s_suppkey", "s_nationkey")
    orders = table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey")
    customer = table(spark, tables_dir, "customer").select("c_custkey", "c_nationkey")
    return (
        lineitem.join(supplier, F.col("l_suppkey") == F.col("s_suppkey"))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(customer, F.col("o_custkey") == F.col("c_custkey"))
        .where(F.col("s_nationkey").isNotNull() & F.col("c_nationkey").isNotNull())
        .select(
            F.col("s_nationkey").cast("string").alias("src"),
            F.col("c_nationkey").cast("string").alias("dst"),
        )
    )


def trade_nation_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-round PageRank of nations over the shipping edges."""
    return pagerank(trade_edges(spark, tables_dir), ROUNDS)


# -- reference SQL (DuckDB, tables as views) --------------------------------------------

TRADE_EDGES_SQL = """
SELECT s.s_nationkey::VARCHAR AS src, c.c_nationkey::VARCHAR AS dst
FROM lineitem l JOIN supplier s ON l.l_suppkey = s.s_suppkey
JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN customer c ON o.o_custkey = c.c_custkey
WHERE s.s_nationkey IS NOT NULL AND c.c_nationkey IS NOT NULL"""
TRADE_NATION_RANKS_SQL = pagerank_sql(TRADE_EDGES_SQL, ROUNDS)
