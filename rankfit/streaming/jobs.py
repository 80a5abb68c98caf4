"""Structured Streaming jobs over arriving flight records and delivered CSV files.

Every job writes through ``foreachBatch`` into Parquet tables under its output folder
and keeps its progress in ``<out>/_checkpoint``.  Each micro-batch writes a folder named by
its id, so a batch replayed after a restart rewrites its own files instead of adding rows:
a stop at any point neither loses nor repeats input.

By default a batch takes all files that have arrived; ``files_per_batch`` makes it smaller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfit.operators.pagerank import ROUNDS, pagerank
from rankfit.operators.upsert import read_latest_table, upsert_latest
from rankfit.plans.ingest import MIN_FIELDS, classify_lines
from rankfit.session import bounded_broadcast, checkpointed, hadoop_path_exists, work_path
from rankfit.sources.flights import flight_edges
from rankfit.sources.lines import SPLIT_LINES, number_lines

FLIGHTS_SCHEMA = (
    "flight_id bigint, fl_date date, carrier string, flight_num int, origin_airport_id bigint, "
    "dest_airport_id bigint, origin string, dest string, crs_dep_time int, distance double, "
    "dep_delay double, arr_delay double, cancelled boolean, loaded_at timestamp"
)


def _run(stream: DataFrame, out_dir: str, handler, trigger_once: bool = True) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{out_dir}/_checkpoint")
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    query.awaitTermination()


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if hadoop_path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


# -- CSV files to edges ----------------------------------------------------------------


def stream_flight_edges(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Ingest the CSV files arriving in ``source_dir`` into an edge table.

    Files are read as text lines that end at a newline, one carriage return before it left
    out.  Each batch adds its files' first lines to the header table, writes its non-header
    lines' edges and bad lines under its batch id, and the published edges are the stored
    ones minus any line that is a header of any file seen so far.
    """
    reader = spark.readStream.schema("value string").option("lineSep", "\n").option("recursiveFileLookup", "true")
    lines = _limited(reader, files_per_batch).text(source_dir).selectExpr(*SPLIT_LINES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        numbered = checkpointed(number_lines(batch).withColumn("value", F.regexp_replace("value", r"\r\z", "")))
        headers = numbered.where(F.col("line_no") == 1).select(F.col("value").alias("header")).distinct()
        headers.write.mode("overwrite").parquet(f"{out_dir}/headers/batch={batch_id}")
        known, _ = bounded_broadcast(session.read.parquet(f"{out_dir}/headers").select("header").distinct())
        data = classify_lines(numbered.join(known, numbered["value"] == known["header"], "left_anti"))
        good = data.where(F.col("n_fields") >= MIN_FIELDS).select("file_name", "line_no", "src", "dst", "value")
        good.write.mode("overwrite").parquet(f"{out_dir}/edges/batch={batch_id}")
        bad = data.where(F.col("n_fields") < MIN_FIELDS).select("file_name", "line_no", "value", "n_fields")
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")

    _run(lines, out_dir, handle)
    return read_stream_edges(spark, out_dir)


def read_stream_edges(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published edge table: ``(src, dst)`` for every ingested good line."""
    edges = _read_or_empty(
        spark, f"{out_dir}/edges", "file_name string, line_no bigint, src string, dst string, value string"
    )
    headers, _ = bounded_broadcast(_read_or_empty(spark, f"{out_dir}/headers", "header string").select("header").distinct())
    return edges.join(headers, edges["value"] == headers["header"], "left_anti").select("src", "dst")


# -- flight records --------------------------------------------------------------------


def _limited(reader, files_per_batch: int | None):
    return reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader


def _flight_stream(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    return _limited(spark.readStream.schema(FLIGHTS_SCHEMA), files_per_batch).parquet(source)


def _current(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest_table(spark, f"{out_dir}/current", "flight_id", "loaded_at", FLIGHTS_SCHEMA)


def stream_route_counts(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Distinct current flights per route while flight records arrive.

    Each batch is merged into the current-flights table, at the cost of the batch alone;
    routes are counted over the latest version of each flight when they are read.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch, f"{out_dir}/current", "flight_id", "loaded_at", str(batch_id))

    _run(_flight_stream(spark, source, files_per_batch), out_dir, handle)
    return read_route_counts(spark, out_dir)


def read_route_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(origin_airport_id, dest_airport_id, flights)`` over everything seen so far."""
    return flight_edges(_current(spark, out_dir)).groupBy(
        F.col("src").alias("origin_airport_id"), F.col("dst").alias("dest_airport_id")
    ).agg(F.count("*").alias("flights"))


def stream_airport_ranks(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Airport PageRank over all current flights, republished after every batch."""
    ranks_path = f"{out_dir}/ranks"

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch, f"{out_dir}/current", "flight_id", "loaded_at", str(batch_id))
        ranks = pagerank(flight_edges(_current(batch.sparkSession, out_dir)), ROUNDS)
        ranks.select(F.col("node").alias("airport_id"), "rank").write.mode("overwrite").parquet(ranks_path)

    _run(_flight_stream(spark, source, files_per_batch), out_dir, handle)
    return _read_or_empty(spark, ranks_path, "airport_id bigint, rank double")


def _closes(lateness: str):
    return F.col("fl_date").cast("timestamp") + F.expr(f"INTERVAL 1 DAY + INTERVAL {lateness}")


def stream_daily_route_counts(
    spark: SparkSession,
    source: str,
    out_dir: str,
    lateness: str = "3 days",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Daily flights per route by flight date, each day closing ``lateness`` after it
    ends (measured on ``loaded_at``); rows loaded after their day closed are dropped.

    A flight counts once, on the route of its latest version that was loaded in time.
    Because the cut-off of a row depends only on its own ``fl_date`` and ``loaded_at``,
    the counts do not depend on arrival order or batch sizes.  A day is reported
    ``closed`` once the stream has seen a ``loaded_at`` past its cut-off.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(F.col("loaded_at") <= _closes(lateness)).select("flight_id", "fl_date", "origin_airport_id", "dest_airport_id", "loaded_at")
        upsert_latest(kept, f"{out_dir}/on_time", "flight_id", "loaded_at", str(batch_id))
        batch.agg(F.max("loaded_at").alias("high")).write.mode("overwrite").parquet(f"{out_dir}/high_marks/batch={batch_id}")

    _run(_flight_stream(spark, source, files_per_batch), out_dir, handle)
    return read_daily_route_counts(spark, out_dir, lateness)


_DAILY = "flight_id bigint, fl_date date, origin_airport_id bigint, dest_airport_id bigint, loaded_at timestamp"


def read_daily_route_counts(spark: SparkSession, out_dir: str, lateness: str = "3 days") -> DataFrame:
    rows = read_latest_table(spark, f"{out_dir}/on_time", "flight_id", "loaded_at", _DAILY)
    high = _read_or_empty(spark, f"{out_dir}/high_marks", "high timestamp").agg(F.max("high")).first()[0]
    counts = rows.where("origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL").groupBy(
        "fl_date", "origin_airport_id", "dest_airport_id"
    ).agg(F.count("*").alias("flights"))
    closed = F.coalesce(F.lit(high).cast("timestamp") > _closes(lateness), F.lit(False))
    return counts.select("fl_date", "origin_airport_id", "dest_airport_id", "flights", closed.alias("closed"))


# -- routes that fall silent --------------------------------------------------------------

_FLOWN = "flight_id bigint, fl_date date, origin_airport_id bigint, dest_airport_id bigint, cancelled boolean, loaded_at timestamp"
_SILENCE = "origin_airport_id bigint, dest_airport_id bigint, last_flight date, next_flight date, days_flown bigint"


def silences(flights: DataFrame, until, days: int = 30) -> DataFrame:
    """Every time that no flight was flown on a route for over ``days`` days.

    ``flights`` have one row per flight; ``until`` is the last day anything is known of.  Each
    silence has the flight days before and after it, the latter NULL while it lasts, and the
    number of days the route was flown until then.
    """
    route = ["origin_airport_id", "dest_airport_id"]
    flown = flights.where("NOT cancelled AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL")
    order = Window.partitionBy(*route).orderBy("fl_date")
    flight_days = flown.select(*route, "fl_date").distinct().select(
        *route,
        F.col("fl_date").alias("last_flight"),
        F.lead("fl_date").over(order).alias("next_flight"),
        F.row_number().over(order).cast("long").alias("days_flown"),
    )
    return flight_days.where(F.date_diff(F.coalesce("next_flight", F.lit(until).cast("date")), "last_flight") > days)


def stream_route_alerts(spark: SparkSession, source: str, out_dir: str, days: int = 30, files_per_batch: int | None = None) -> DataFrame:
    """Raise an alert when a route falls silent, and say when it is flown again.

    After each batch its news are written to ``<out_dir>/alerts``: silences that were ``raised``,
    that ``changed``, above all by the flight that ended them, or that late rows have ``withdrawn``.
    The news are the difference between the silences after this batch and after the one before, so
    a batch repeated after a stop replaces its own news.  Returned are all silences known in the end.
    """
    key = ["origin_airport_id", "dest_airport_id", "last_flight"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        upsert_latest(batch.select(*[c.split()[0] for c in _FLOWN.split(", ")]), f"{out_dir}/current", "flight_id", "loaded_at", str(batch_id))
        batch.agg(F.max("fl_date").alias("day")).write.mode("overwrite").parquet(f"{out_dir}/days/batch={batch_id}")
        until = session.read.parquet(f"{out_dir}/days").agg(F.max("day")).first()[0]
        current = read_latest_table(session, f"{out_dir}/current", "flight_id", "loaded_at", _FLOWN)
        silences(current, until, days).write.mode("overwrite").parquet(f"{out_dir}/silences/{batch_id}")
        now = session.read.schema(_SILENCE).parquet(f"{out_dir}/silences/{batch_id}")
        before = _read_or_empty(session, f"{out_dir}/silences/{batch_id - 1}", _SILENCE)
        both = now.withColumn("new", F.struct("next_flight", "days_flown")).drop("next_flight", "days_flown").join(
            before.withColumn("old", F.struct("next_flight", "days_flown")).drop("next_flight", "days_flown"), key, "full"
        )
        news = F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
        changed = both.where(~F.col("new").eqNullSafe(F.col("old"))).withColumn("silence", F.coalesce("new", "old"))
        changed.select(*key, "silence.*", news.alias("news")).write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")
        session.createDataFrame([(batch_id,)], "batch long").write.mode("overwrite").parquet(f"{out_dir}/latest")

    _run(_flight_stream(spark, source, files_per_batch), out_dir, handle)
    latest = _read_or_empty(spark, f"{out_dir}/latest", "batch long").first()
    return _read_or_empty(spark, f"{out_dir}/silences/{latest[0] if latest else 'none'}", _SILENCE)


# -- registered queries: the flights table read as a stream -----------------------------


def streaming_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route counts of distinct current flights, with the flights table as the stream."""
    return stream_route_counts(spark, f"{tables_dir}/flights.parquet*", work_path(spark, "route-counts"))


def streaming_airport_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport ranks kept up to date over the flights table read as a stream."""
    return stream_airport_ranks(spark, f"{tables_dir}/flights.parquet*", work_path(spark, "stream-ranks"))


def windowed_route_counts_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily route counts with a three-day lateness limit, over the flights stream."""
    return stream_daily_route_counts(spark, f"{tables_dir}/flights.parquet*", work_path(spark, "daily-routes"))



def live_route_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes that fell silent for over 30 days, from the flights table read as a stream."""
    return stream_route_alerts(spark, f"{tables_dir}/flights.parquet*", work_path(spark, "route-alerts"))
