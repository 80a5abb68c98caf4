"""Merging flight deliveries and the streaming jobs, including a stop and restart."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from rankfit.operators.upsert import read_latest_table, upsert_latest
from rankfit.sources.flights import current_flights, flight_edges
from rankfit.streaming.jobs import (
    stream_route_alerts,
    FLIGHTS_SCHEMA,
    read_route_counts,
    stream_airport_ranks,
    stream_daily_route_counts,
    stream_flight_edges,
    stream_route_counts,
)

T0 = datetime.datetime(2031, 1, 3, 6, 0)


def flight(fid, origin, dest, loaded_days, fl_day=1, cancelled=False):
    return (fid, datetime.date(2031, 1, fl_day), "AAA", 1, origin, dest, "X", "Y", 900, 100.0, 1.0, 2.0,
            cancelled, T0 + datetime.timedelta(days=loaded_days))


def deliveries(spark):
    rows = [
        flight(1, 10, 20, 0), flight(1, 10, 20, 0),          # re-delivery
        flight(2, 10, 30, 0), flight(2, 10, 20, 1),          # correction moves the route
        flight(3, 20, 10, 0), flight(3, None, 10, 2),        # correction drops an id
        flight(4, 30, 10, 0, cancelled=True),
        flight(5, 10, 20, 40, fl_day=2),                     # loaded very late
    ]
    return spark.createDataFrame(rows, FLIGHTS_SCHEMA)


def as_set(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_is_idempotent_and_order_free(spark, scratch):
    df = deliveries(spark)
    want = as_set(current_flights(df), "flight_id", "origin_airport_id", "dest_airport_id", "loaded_at")
    path = f"{scratch}/t"
    parts = df.randomSplit([1.0, 1.0, 1.0], seed=3)
    for part in reversed(parts):
        upsert_latest(part, path, "flight_id", "loaded_at")
    upsert_latest(parts[1], path, "flight_id", "loaded_at")
    got = as_set(read_latest_table(spark, path, "flight_id", "loaded_at", df.schema), "flight_id", "origin_airport_id", "dest_airport_id", "loaded_at")
    assert got == want


def write_batches(df, folder, n):
    for i, part in enumerate(df.randomSplit([1.0] * n, seed=11)):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch{i}"))
    return folder


def test_route_counts_survive_a_restart(spark, scratch):
    df = deliveries(spark)
    incoming = f"{scratch}/in"
    os.makedirs(incoming)
    parts = df.randomSplit([1.0, 1.0], seed=5)
    parts[0].coalesce(1).write.parquet(f"{incoming}/p0")
    stream_route_counts(spark, f"{incoming}/*", f"{scratch}/out")
    parts[1].coalesce(1).write.parquet(f"{incoming}/p1")
    got = as_set(stream_route_counts(spark, f"{incoming}/*", f"{scratch}/out"), "origin_airport_id", "dest_airport_id", "flights")
    assert got == [(10, 20, 3), (30, 10, 1)]
    again = as_set(read_route_counts(spark, f"{scratch}/out"), "origin_airport_id", "dest_airport_id", "flights")
    assert again == got


def test_airport_ranks_follow_the_stream(spark, scratch):
    df = deliveries(spark)
    incoming = f"{scratch}/in"
    write_batches(df, incoming, 3)
    got = {r.airport_id: r.rank for r in stream_airport_ranks(spark, f"{incoming}/*", f"{scratch}/out").collect()}
    from rankfit.operators.pagerank import pagerank

    want = {r.node: r.rank for r in pagerank(flight_edges(current_flights(df)), 50).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v, rel=1e-12) for k, v in want.items())


def test_daily_counts_drop_rows_loaded_after_the_day_closed(spark, scratch):
    df = deliveries(spark)
    incoming = f"{scratch}/in"
    write_batches(df, incoming, 2)
    got = as_set(stream_daily_route_counts(spark, f"{incoming}/*", f"{scratch}/out", lateness="3 days"),
                 "fl_date", "origin_airport_id", "dest_airport_id", "flights", "closed")
    day = datetime.date(2031, 1, 1)
    # Flight 2 counts on its corrected route only; the correction of flight 3 and all of
    # flight 5 were loaded after their day closed.
    assert got == [(day, 10, 20, 2, True), (day, 20, 10, 1, True), (day, 30, 10, 1, True)]


def test_interrupted_merge_is_repeated_without_loss(spark, scratch):
    df, path = deliveries(spark), f"{scratch}/t"
    early, late = df.where("loaded_at < '2031-01-04'"), df.where("loaded_at >= '2031-01-04'")
    upsert_latest(early, path, "flight_id", "loaded_at", "0")
    before = sorted(os.listdir(f"{path}/batch=0"))
    # What a stopped write leaves: files that were never committed.
    os.makedirs(f"{path}/batch=1/_temporary/0")
    read = lambda: as_set(read_latest_table(spark, path, "flight_id", "loaded_at", df.schema), "flight_id", "loaded_at")
    assert read() == as_set(current_flights(early), "flight_id", "loaded_at")
    for _ in range(2):
        upsert_latest(late, path, "flight_id", "loaded_at", "1")
        assert read() == as_set(current_flights(df), "flight_id", "loaded_at")
    assert sorted(os.listdir(f"{path}/batch=0")) == before


def test_streams_without_rows(spark, scratch):
    spark.createDataFrame([], FLIGHTS_SCHEMA).write.parquet(f"{scratch}/in/none")
    for k, job in enumerate((stream_route_counts, stream_airport_ranks, stream_daily_route_counts)):
        assert job(spark, f"{scratch}/in/*", f"{scratch}/out{k}").count() == 0


def test_edge_stream_restart_neither_loses_nor_repeats(spark, scratch):
    incoming = f"{scratch}/in"
    os.makedirs(incoming)

    def put(name, text):
        with open(os.path.join(incoming, name), "w", encoding="utf-8") as fh:
            fh.write(text)

    head = "A,B,C,ORIGIN,DEST"
    put("1.csv", f"{head}\nx,x,x,1,2\nx,x,x,1,2\nbad\n")
    stream_flight_edges(spark, incoming, f"{scratch}/out")
    # A later file whose first line appeared as data in the earlier one.
    put("2.csv", "x,x,x,1,2\nx,x,x,3,4\n")
    put("3.csv", f"{head}\nx,x,x,5,6\n{head}\n")
    got = sorted((r.src, r.dst) for r in stream_flight_edges(spark, incoming, f"{scratch}/out").collect())
    assert got == [("3", "4"), ("5", "6")]
    quarantined = spark.read.parquet(f"{scratch}/out/quarantine").select("value").collect()
    assert [r.value for r in quarantined] == ["bad"]


def test_alerts_are_raised_changed_and_withdrawn_once(spark, scratch):
    incoming = f"{scratch}/in"
    day = datetime.date(2031, 1, 1)
    steps = [
        [flight(1, 10, 20, 0), (*flight(9, 30, 40, 0)[:1], day + datetime.timedelta(days=60), *flight(9, 30, 40, 0)[2:])],
        [(*flight(2, 10, 20, 0)[:1], day + datetime.timedelta(days=50), *flight(2, 10, 20, 0)[2:])],
        [flight(1, 10, 20, 5, cancelled=True)],
    ]
    news = []
    for i, rows in enumerate(steps):
        spark.createDataFrame(rows, FLIGHTS_SCHEMA).coalesce(1).write.parquet(f"{incoming}/p{i}")
        found = stream_route_alerts(spark, f"{incoming}/*", f"{scratch}/out")
        # A restart without new files raises nothing again.
        stream_route_alerts(spark, f"{incoming}/*", f"{scratch}/out")
        news.append(as_set(spark.read.parquet(f"{scratch}/out/alerts/batch={i}"), "origin_airport_id", "last_flight", "next_flight", "news"))
    later = day + datetime.timedelta(days=50)
    assert news == [[(10, day, None, "raised")], [(10, day, later, "changed")], [(10, day, later, "withdrawn")]]
    assert len(spark.read.parquet(f"{scratch}/out/alerts").collect()) == 3
    assert found.isEmpty()
