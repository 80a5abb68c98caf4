"""Joins whose keys may be very unevenly spread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it has more than one in so many rows; there can't be more hot keys than that.
HOT_SHARE = 1000


def join_unique(rows: DataFrame, unique: DataFrame, key: str, hot_share: int = HOT_SHARE) -> DataFrame:
    """Left join of ``rows`` with ``unique``, which has each value of ``key`` once at most.

    Rows of hot keys stay where they are: at most ``hot_share`` rows of ``unique`` belong to them,
    and those are broadcast.  All others are shuffled by key.  Rows with a NULL key match nothing.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count()
    total = F.lit(rows.count())
    hot = [r[0] for r in counts.where(F.col("count") * hot_share > total).select(key).collect()]
    if not hot:
        return rows.join(unique, key, "left")
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    return (
        rows.where(is_hot)
        .join(F.broadcast(unique.where(is_hot)), key, "left")
        .unionByName(rows.where(~is_hot).join(unique.where(~is_hot), key, "left"))
    )
