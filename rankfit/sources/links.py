"""Crawled link lists and the page graph derived from them.

A page may be fetched several times; its rows' lists are concatenated.  NULL lists
count as empty and NULL elements are skipped.  Ids are compared exactly, so case and
trailing spaces make distinct pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfit.operators.graph import edges_from_adjacency


def link_edges(link_lists: DataFrame) -> DataFrame:
    """``(src, dst)``: one row per non-NULL link, duplicates and self-links kept."""
    return edges_from_adjacency(link_lists.select("src", "neighbors"))


def link_nodes(link_lists: DataFrame) -> DataFrame:
    """``(node, is_source)``: every ``src`` value (whatever its list holds) and every
    link target."""
    sources = link_lists.select(F.col("src").alias("node"), F.lit(True).alias("is_source"))
    targets = link_edges(link_lists).select(F.col("dst").alias("node"), F.lit(False).alias("is_source"))
    return sources.unionByName(targets).groupBy("node").agg(F.max("is_source").alias("is_source"))
