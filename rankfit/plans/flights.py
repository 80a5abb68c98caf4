"""Jobs over delivered flight records (``flights``) and the airport dimension.

Most jobs start from the current version of each flight and treat every current flight
with both airport ids as one edge origin -> destination (cancelled flights count);
many flights on a route act as its weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfit.operators import graph
from rankfit.operators.communities import communities
from rankfit.operators.logistic import fit_categories
from rankfit.operators.pagerank import ROUNDS, pagerank
from rankfit.operators.shortest_paths import shortest_paths
from rankfit.operators.upsert import read_latest_table, upsert_latest
from rankfit.plans.links import top_k
from rankfit.plans.reference_sql import pagerank_sql
from rankfit.session import checkpointed, table, work_path
from rankfit.sources.flights import current_flights, flight_edges


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_flights(table(spark, tables_dir, "flights"))


def _airport_ranks(edges: DataFrame, *graph_cols: str, strategy: str = "auto") -> DataFrame:
    ranks = pagerank(edges, ROUNDS, graph_cols=graph_cols, strategy=strategy)
    return ranks.select(*graph_cols, F.col("node").alias("airport_id"), "rank")


def publish(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet, replacing earlier output, and read it back.

    With ``partition_by`` only the partitions present in ``df`` are replaced.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def flight_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every delivered flight record into a fresh current-flights table."""
    path = work_path(spark, "current-flights")
    flights = table(spark, tables_dir, "flights")
    upsert_latest(flights, path, "flight_id", "loaded_at")
    return read_latest_table(spark, path, "flight_id", "loaded_at", flights.schema)


def route_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-round airport PageRank over current flights, written to a rank table."""
    ranks = _airport_ranks(flight_edges(_current(spark, tables_dir)))
    return publish(ranks, work_path(spark, "route-ranks"))


def pagerank_broadcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-round airport PageRank over every delivered row (re-deliveries count), with
    the few airport ranks broadcast to the many edges each round."""
    edges = flight_edges(table(spark, tables_dir, "flights"))
    return _airport_ranks(edges, strategy="broadcast")


def top_ranked_airports(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most central airports with their code and city."""
    ranks = _airport_ranks(flight_edges(_current(spark, tables_dir)))
    best = top_k(ranks, k, "airport_id")
    airports = table(spark, tables_dir, "airports").select("airport_id", "code", "city")
    # The top-k side holds at most k rows: broadcast its ids to pick the matching
    # airports without shuffling the dimension, then attach them (both sides <= k rows).
    matched = airports.join(F.broadcast(best.select("airport_id")), "airport_id", "left_semi")
    return best.join(F.broadcast(matched), "airport_id", "left").select(
        "position", "airport_id", "rank", "code", "city"
    )


def carrier_airport_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport PageRank within each carrier's own network, all carriers in one loop."""
    edges = flight_edges(_current(spark, tables_dir), "carrier")
    return _airport_ranks(edges, "carrier")


def monthly_ranks(flights: DataFrame) -> DataFrame:
    """``(month, airport_id, rank)``: each calendar month of ``fl_date`` ranked as its
    own graph, all months in one loop."""
    dated = flights.withColumn("month", F.trunc("fl_date", "month"))
    return _airport_ranks(flight_edges(dated, "month"), "month")


def write_monthly_ranks(flights: DataFrame, path: str) -> DataFrame:
    """Rank the months present in ``flights`` and replace just those months in the rank
    history table at ``path``."""
    return publish(monthly_ranks(flights), path, "month")


def monthly_airport_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly airport ranks written as month slices of a fresh history table."""
    history = write_monthly_ranks(_current(spark, tables_dir), work_path(spark, "monthly-ranks"))
    return history.select(F.col("month").cast("date").alias("month"), "airport_id", "rank")


def airport_rank_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each airport's monthly rank against the previous calendar month."""
    ranks = monthly_ranks(_current(spark, tables_dir))
    prev = ranks.select(
        F.add_months("month", 1).alias("month"), "airport_id", F.col("rank").alias("prev_rank")
    )
    return ranks.join(prev, ["month", "airport_id"]).select(
        "month", "airport_id", "rank", "prev_rank", (F.col("rank") - F.col("prev_rank")).alias("change")
    )


def airport_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures and distinct destinations per origin airport."""
    pairs = graph.edge_multiplicity(flight_edges(_current(spark, tables_dir)))
    return pairs.groupBy(F.col("src").alias("airport_id")).agg(
        F.sum("mult").cast("long").alias("departures"),
        F.count(F.lit(1)).alias("destinations"),
    )


def route_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per route and the route's share of its origin's departures.

    Origin totals are a second, partially aggregated pass over the distinct routes; the
    join back to them is left to AQE (broadcast when small, skew-split otherwise), so a
    hub origin never lands in a single task the way a window partition would.
    """
    pairs = graph.edge_multiplicity(flight_edges(_current(spark, tables_dir)))
    totals = pairs.groupBy("src").agg(F.sum("mult").alias("departures"))
    return pairs.join(totals, "src").select(
        F.col("src").alias("origin_airport_id"),
        F.col("dst").alias("dest_airport_id"),
        F.col("mult").alias("flights"),
        (F.col("mult") / F.col("departures")).alias("share"),
    )


def unknown_airport_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport ids used by current flights that the airport table does not know."""
    current = _current(spark, tables_dir)
    refs = current.select(
        F.explode(
            F.array(
                F.struct(F.col("origin_airport_id").alias("airport_id"), F.lit(1).alias("o"), F.lit(0).alias("d")),
                F.struct(F.col("dest_airport_id").alias("airport_id"), F.lit(0).alias("o"), F.lit(1).alias("d")),
            )
        ).alias("r")
    ).select("r.*").where(F.col("airport_id").isNotNull())
    counts = refs.groupBy("airport_id").agg(
        F.sum("o").cast("long").alias("as_origin"), F.sum("d").cast("long").alias("as_dest")
    )
    known = table(spark, tables_dir, "airports").select("airport_id")
    return counts.join(known, "airport_id", "left_anti")


def region_rank_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the centrality sits: total 50-round PageRank of the airports of each region
    over current flights, with the ranked airport count and the top airport's share of the
    region's rank.  Airports missing from the dimension are grouped under a NULL region."""
    ranks = _airport_ranks(flight_edges(_current(spark, tables_dir)))
    airports = table(spark, tables_dir, "airports").select("airport_id", "region")
    placed = ranks.join(airports, "airport_id", "left")
    return placed.groupBy("region").agg(
        F.count(F.lit(1)).alias("airports"),
        F.sum("rank").alias("rank_mass"),
        (F.max("rank") / F.sum("rank")).alias("top_share"),
    )


def route_rank_weighted_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-haul hubs: 50-round airport PageRank in which each route weighs its mean distance,
    however many flights it has.  Flights without a positive, finite distance are left out."""
    current = _current(spark, tables_dir)
    flown = current.where((F.col("distance") > 0) & (F.col("distance") < float("inf")))
    routes = flight_edges(flown, "distance").groupBy("src", "dst").agg(F.avg("distance").alias("distance"))
    return pagerank(routes, ROUNDS, size_col="distance").select(F.col("node").alias("airport_id"), "rank")


def traffic_trend(edges: DataFrame) -> DataFrame:
    """``(src, dst, flights, slope, forecast)`` from edges dated by ``fl_date``.

    A straight line is fitted to each route's flights per month, from the first to the last
    month of all routes; ``forecast`` is its value in the month after.  The sums that the line
    needs are those of the flights' month numbers, so months without a flight need no rows.
    """
    month = F.year("fl_date") * 12 + F.month("fl_date")
    routes = checkpointed(
        edges.withColumn("month", month).groupBy("src", "dst").agg(
            F.count(F.lit(1)).alias("flights"), F.sum("month").alias("months"), F.min("month").alias("first"), F.max("month").alias("last")
        )
    )
    first, last = routes.agg(F.min("first"), F.max("last")).first()
    n = last - first + 1 if first is not None else 1
    # Twice the sum over all flights of their month's distance from the middle month.
    lean = 2 * (F.col("months") - F.col("flights") * (first or 0)) - F.col("flights") * (n - 1)
    slope = 6 * lean / (n * (n * n - 1)) if n > 1 else F.lit(0.0)
    return routes.select(
        "src", "dst", "flights", F.round(slope, 6).alias("slope"), F.round(F.col("flights") / n + slope * ((n + 1) / 2), 6).alias("forecast")
    )


def route_traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's flights on every route by the trend of its monthly flights."""
    trend = traffic_trend(flight_edges(_current(spark, tables_dir), "fl_date"))
    return trend.withColumnsRenamed({"src": "origin_airport_id", "dst": "dest_airport_id"})


def route_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural regions of airports: much traffic within them, little between them."""
    regions = communities(flight_edges(_current(spark, tables_dir)))
    return regions.select(F.col("node").alias("airport_id"), "community")


def shortest_route_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shortest way between any two airports, changes included, and its number of flights."""
    routes = flight_edges(_current(spark, tables_dir), "distance").where("distance > 0 AND distance < double('Infinity')")
    return shortest_paths(routes).select(
        F.col("src").alias("origin_airport_id"), F.col("dst").alias("dest_airport_id"), "distance", F.col("hops").alias("flights")
    )


def cancellation_probabilities(flights: DataFrame, model_path: str) -> DataFrame:
    """``(flight_id, probability)`` of being cancelled, by carrier, both airports and calendar month.

    ``flights`` have one row per flight.  The weights are written to ``model_path``.
    """
    columns = ["carrier", "origin_airport_id", "dest_airport_id", "month"]
    flights = checkpointed(flights.select("flight_id", "cancelled", *columns[:3], F.month("fl_date").alias("month")))
    counts = flights.groupBy(columns).agg(F.count("*").alias("n"), F.count_if("cancelled").alias("positive"))
    model, scored = fit_categories(counts, columns)
    publish(model.table(flights), model_path)
    same = [flights[c].eqNullSafe(scored[c]) for c in columns]
    return flights.join(scored, same).select("flight_id", "probability")


def cancellation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each current flight is to be cancelled, with the model written to a table."""
    return cancellation_probabilities(_current(spark, tables_dir), work_path(spark, "cancellation-model"))


# -- reference SQL (DuckDB, tables as views) --------------------------------------------

CURRENT_FLIGHTS_SQL = (
    "SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC) = 1"
)
CURRENT_EDGES_SQL = (
    f"SELECT origin_airport_id AS src, dest_airport_id AS dst FROM ({CURRENT_FLIGHTS_SQL}) "
    "WHERE origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL"
)
FLIGHT_UPSERT_LATEST_SQL = CURRENT_FLIGHTS_SQL
ROUTE_PAGERANK_SQL = pagerank_sql(CURRENT_EDGES_SQL, ROUNDS, tail="SELECT node AS airport_id, rank FROM ranks")
PAGERANK_BROADCAST_SQL = pagerank_sql(
    "SELECT origin_airport_id AS src, dest_airport_id AS dst FROM flights "
    "WHERE origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL",
    ROUNDS,
    tail="SELECT node AS airport_id, rank FROM ranks",
)
TOP_RANKED_AIRPORTS_SQL = pagerank_sql(
    CURRENT_EDGES_SQL, ROUNDS,
    tail="SELECT t.position, t.airport_id, t.rank, a.code, a.city FROM ("
    "SELECT (row_number() OVER (ORDER BY rank DESC, node))::INT AS position, node AS airport_id, rank "
    "FROM ranks ORDER BY rank DESC, node LIMIT 20) t LEFT JOIN airports a USING (airport_id)",
)
CARRIER_AIRPORT_RANKS_SQL = pagerank_sql(
    f"SELECT carrier, origin_airport_id AS src, dest_airport_id AS dst FROM ({CURRENT_FLIGHTS_SQL}) "
    "WHERE origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL",
    ROUNDS, keys=("carrier",),
    tail="SELECT carrier, node AS airport_id, rank FROM ranks",
)
_MONTH_EDGES_SQL = (
    f"SELECT date_trunc('month', fl_date)::DATE AS month, origin_airport_id AS src, dest_airport_id AS dst "
    f"FROM ({CURRENT_FLIGHTS_SQL}) WHERE origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL"
)
MONTHLY_AIRPORT_RANKS_SQL = pagerank_sql(
    _MONTH_EDGES_SQL, ROUNDS, keys=("month",), tail="SELECT month, node AS airport_id, rank FROM ranks"
)
AIRPORT_RANK_CHANGE_SQL = pagerank_sql(
    _MONTH_EDGES_SQL, ROUNDS, keys=("month",),
    tail="SELECT c.month, c.node AS airport_id, c.rank, p.rank AS prev_rank, c.rank - p.rank AS change "
    "FROM ranks c JOIN ranks p ON p.node = c.node AND p.month + INTERVAL 1 MONTH = c.month",
)
AIRPORT_DEPARTURES_SQL = (
    f"SELECT src AS airport_id, count(*) AS departures, count(DISTINCT dst) AS destinations "
    f"FROM ({CURRENT_EDGES_SQL}) GROUP BY src"
)
ROUTE_MULTIPLICITY_SQL = f"""
SELECT src AS origin_airport_id, dst AS dest_airport_id, count(*) AS flights,
       count(*) / sum(count(*)) OVER (PARTITION BY src) AS share
FROM ({CURRENT_EDGES_SQL}) GROUP BY src, dst"""
UNKNOWN_AIRPORT_REFS_SQL = f"""
WITH c AS ({CURRENT_FLIGHTS_SQL}),
r AS (SELECT origin_airport_id AS airport_id, 1 AS o, 0 AS d FROM c
      UNION ALL SELECT dest_airport_id, 0, 1 FROM c)
SELECT airport_id, sum(o)::BIGINT AS as_origin, sum(d)::BIGINT AS as_dest FROM r
WHERE airport_id IS NOT NULL AND airport_id NOT IN (SELECT airport_id FROM airports)
GROUP BY airport_id"""
STREAMING_ROUTE_COUNTS_SQL = (
    f"SELECT src AS origin_airport_id, dst AS dest_airport_id, count(*) AS flights "
    f"FROM ({CURRENT_EDGES_SQL}) GROUP BY src, dst"
)
REGION_RANK_MASS_SQL = pagerank_sql(
    CURRENT_EDGES_SQL, ROUNDS,
    tail="SELECT a.region, count(*) AS airports, sum(r.rank) AS rank_mass, max(r.rank) / sum(r.rank) AS top_share "
    "FROM ranks r LEFT JOIN airports a ON a.airport_id = r.node GROUP BY a.region",
)
ROUTE_RANK_WEIGHTED_BY_DISTANCE_SQL = f"""
WITH RECURSIVE d AS (
  SELECT origin_airport_id AS src, dest_airport_id AS dst, avg(distance) AS d FROM ({CURRENT_FLIGHTS_SQL})
  WHERE origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL AND distance > 0 AND isfinite(distance) GROUP BY 1, 2),
w AS (SELECT src, dst, d / sum(d) OVER (PARTITION BY src) AS weight FROM d),
walk(round, node, rank) AS (
  SELECT DISTINCT 0, src, 1.0::DOUBLE FROM d
  UNION ALL
  SELECT r.round + 1, w.dst, 0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank * w.weight)
  FROM walk r JOIN w ON w.src = r.node WHERE r.round < {ROUNDS} GROUP BY r.round, w.dst)
SELECT node AS airport_id, rank FROM walk WHERE round = {ROUNDS}"""
ROUTE_TRAFFIC_FORECAST_SQL = f"""
WITH f AS (
  SELECT origin_airport_id, dest_airport_id, year(fl_date) * 12 + month(fl_date) AS m FROM ({CURRENT_FLIGHTS_SQL})
  WHERE origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL),
months AS (SELECT unnest(range(min(m), max(m) + 1)) AS m, min(m) AS first, max(m) AS last FROM f),
counts AS (
  SELECT r.origin_airport_id, r.dest_airport_id, t.m - t.first + 1 AS t, t.last - t.first + 1 AS n, count(f.m) AS y
  FROM (SELECT DISTINCT origin_airport_id, dest_airport_id FROM f) r CROSS JOIN months t
  LEFT JOIN f ON f.m = t.m AND f.origin_airport_id = r.origin_airport_id AND f.dest_airport_id = r.dest_airport_id
  GROUP BY ALL),
lines AS (
  SELECT origin_airport_id, dest_airport_id, sum(y)::BIGINT AS flights, avg(y) AS mean, any_value(n) AS n,
    CASE WHEN any_value(n) = 1 THEN 0 ELSE regr_slope(y, t) END AS slope FROM counts GROUP BY ALL)
SELECT origin_airport_id, dest_airport_id, flights, round(slope, 6) AS slope, round(mean + slope * (n + 1) / 2, 6) AS forecast FROM lines"""
