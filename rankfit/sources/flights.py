"""Delivered flight records and the flight graph.

Flight records are delivered more than once: exact re-deliveries repeat a
``(flight_id, loaded_at)`` pair, corrections repeat the ``flight_id`` with a later
``loaded_at``.  The *current* record of a flight is its row with the greatest
``loaded_at``.  It is found with one ``max_by`` per column in a grouped aggregation, which
Spark computes partially on the map side, so repeated ids never pile up in one task.
Columns that a job does not use are neither read nor shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLIGHT_COLUMNS = [
    "flight_id", "fl_date", "carrier", "flight_num", "origin_airport_id", "dest_airport_id",
    "origin", "dest", "crs_dep_time", "distance", "dep_delay", "arr_delay", "cancelled",
    "loaded_at",
]


def latest_by_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, all columns kept.

    Rows tied on ``(key, order)`` must be copies of each other; any of them is returned.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.max_by(c, order).alias(c) for c in others])


def current_flights(flights: DataFrame) -> DataFrame:
    """The latest version of each flight, all columns as delivered."""
    return latest_by_key(flights, "flight_id", "loaded_at")


def flight_edges(flights: DataFrame, *keep: str) -> DataFrame:
    """``(keep.., src, dst)``: one edge origin -> destination per flight row with both
    airport ids present; cancelled flights count."""
    return flights.where(
        F.col("origin_airport_id").isNotNull() & F.col("dest_airport_id").isNotNull()
    ).select(*keep, F.col("origin_airport_id").alias("src"), F.col("dest_airport_id").alias("dst"))
