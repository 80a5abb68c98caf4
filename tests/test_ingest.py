"""Delivered CSV lines: reading files, headers, edge fields, quarantine, typed parsing."""

import csv
import datetime
import re
import io
import os

import pytest
from pyspark.sql import functions as F

from rankfit.plans.ingest import airport_ranks_from_csv_files, classify_lines, parse_flight_csv, split_edges
from rankfit.sources.lines import drop_headers, read_numbered_lines

HEADER = "c0,c1,c2,ORIGIN_AIRPORT_ID,DEST_AIRPORT_ID"


def lines_frame(spark, texts, file_name="f.csv"):
    return spark.createDataFrame(
        [(file_name, i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no long, value string"
    )


def test_read_keeps_bom_and_splits_every_line_ending(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "wb") as fh:
        fh.write("﻿H,1\r\nx,2\ry,3\n\n﻿H,1\nlast".encode("utf-8"))
    with open(os.path.join(scratch, "b.csv"), "wb") as fh:
        fh.write(b"only\n")
    open(os.path.join(scratch, "empty.csv"), "wb").close()
    got = sorted((os.path.basename(r.file_name), r.line_no, r.value) for r in read_numbered_lines(spark, scratch).collect())
    assert got == [
        ("a.csv", 1, "﻿H,1"), ("a.csv", 2, "x,2"), ("a.csv", 3, "y,3"), ("a.csv", 4, ""),
        ("a.csv", 5, "﻿H,1"), ("a.csv", 6, "last"), ("b.csv", 1, "only"),
    ]


def test_one_file_is_read_by_several_tasks(spark, scratch):
    texts = ["\ufeffH,1", *(f"line {i}" * (i % 5) for i in range(500)), "", ""]
    with open(os.path.join(scratch, "a b.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(f"{t}\r\n" for t in texts))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        assert spark.read.text(scratch).rdd.getNumPartitions() > 4
        rows = read_numbered_lines(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [r.value for r in sorted(rows, key=lambda r: r.line_no)] == texts
    assert sorted(r.line_no for r in rows) == list(range(1, len(texts) + 1))


@pytest.mark.parametrize("line,fields", [("a,b,\r", 3), ("a,b,c,\r", 4), ("a,b,c,10,\r", 5), ("a,b,c,10,20,\r", 6), ("a,b,c,,", 3)])
def test_a_field_with_a_carriage_return_is_not_empty(spark, line, fields):
    edges, bad = split_edges(lines_frame(spark, [line]))
    assert edges.count() == (fields >= 5)
    assert [r.n_fields for r in bad.collect()] == [fields] * (fields < 5)


def test_whole_csv_job(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for name, text in {"1.csv": f"{HEADER}\nx,x,x,1,2\nx,x,x,2,1\nbad\n\n", "2.csv": f"{HEADER}\r\nx,x,x,2,3\r\n{HEADER}\r\n"}.items():
        with open(f"{scratch}/in/{name}", "w", newline="") as fh:
            fh.write(text)
    for _ in range(2):
        ranks = airport_ranks_from_csv_files(spark, f"{scratch}/in", f"{scratch}/ranks", f"{scratch}/bad", rounds=1)
        # 1 gets half of 2's rank, 2 all of 1's, 3 the other half of 2's.
        assert {r.node: r.rank for r in ranks.collect()} == pytest.approx({"1": 0.575, "2": 1.0, "3": 0.575})
        bad = spark.read.parquet(f"{scratch}/bad").collect()
        assert sorted((os.path.basename(r.file_name), r.line_no, r.value) for r in bad) == [("1.csv", 4, "bad"), ("1.csv", 5, "")]


def test_headers_are_dropped_wherever_they_occur(spark):
    one = lines_frame(spark, [HEADER, "x,x,x,10,20", HEADER, '"c0",c1'], "one.csv")
    two = lines_frame(spark, ['"c0",c1', "x,x,x,1,2", HEADER + " "], "two.csv")
    kept = sorted((r.file_name, r.line_no) for r in drop_headers(one.unionByName(two)).collect())
    assert kept == [("one.csv", 2), ("two.csv", 2), ("two.csv", 3)]


def test_edge_fields_follow_the_line_rules(spark):
    texts = [
        "x,x,x,10,20", "x,x,x,10,20", "x,x,x, 20 ,\t30", "x,x,x,30,10,extra,", 'x,x,x,"10",30',
        "x,x,x,,30", "x,x,x,10,", "x,x,x", "", ",,,,,", "x,x,x, 40,50\r",
    ]
    edges, bad = split_edges(lines_frame(spark, texts))
    got = sorted((r.line_no, r.src, r.dst) for r in edges.collect())
    assert got == [(1, "10", "20"), (2, "10", "20"), (3, "20", "30"), (4, "30", "10"), (5, '"10"', "30"),
                   (6, "", "30"), (11, " 40", "50")]
    assert sorted((r.line_no, r.n_fields) for r in bad.collect()) == [(7, 4), (8, 3), (9, 0), (10, 0)]


def python_parse(value):
    """Brute-force reading of one line with Python's csv module, for comparison."""
    text = value[:-1] if value.endswith("\r") else value
    fields = next(csv.reader(io.StringIO(text), skipinitialspace=False)) if text else [""]
    if len(fields) not in (12, 13):
        return None
    f = [x.strip(" \t") if not x.startswith('"') else x for x in fields]

    def num(x, kind):
        if x == "":
            return None
        if kind is int and not re.fullmatch(r"[+-]?[0-9]+", x):
            raise ValueError(x)  # e.g. a no-break space is not trimmed and not a digit
        return kind(x)

    try:
        if f[3] == "" or f[4] == "":
            return None
        ids = (num(f[3], int), num(f[4], int))
        date = datetime.datetime.strptime(f[0], "%Y-%m-%d").date()
        nums = (num(f[2], int), num(f[7], int), num(f[8], float), num(f[9], float), num(f[10], float))
        cancelled = None if f[11] == "" else {0.0: False, 1.0: True}[float(f[11])]
    except (ValueError, KeyError):
        return None
    return (date, f[1] or None, nums[0], ids[0], ids[1], f[5] or None, f[6] or None, nums[1], nums[2], nums[3], nums[4], cancelled)


def test_typed_parse_agrees_with_python_csv(spark, odd):
    lines = spark.read.parquet(f"{odd}/flight_lines.parquet")
    data = drop_headers(lines)
    typed, rejected = parse_flight_csv(data)
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in typed.collect()}
    rejected_keys = {(r.file_name, r.line_no) for r in rejected.collect()}
    want = {}
    for r in data.collect():
        parsed = python_parse(r.value)
        if parsed is not None:
            want[(r.file_name, r.line_no)] = parsed
    assert set(got) == set(want)
    for k, row in want.items():
        assert got[k] == pytest.approx(row) or got[k] == row
    assert not (set(got) & rejected_keys)


def test_classify_keeps_every_line(spark):
    df = classify_lines(lines_frame(spark, ["a,b", "x,x,x,1,2"]))
    assert df.count() == 2 and df.where(F.col("src").isNull()).count() == 1


def test_other_field_positions(spark):
    edges, bad = split_edges(lines_frame(spark, ["a,b,c", "a,b"]), src_index=0, dst_index=2)
    assert [(r.src, r.dst) for r in edges.collect()] == [("a", "c")]
    assert [r.line_no for r in bad.collect()] == [2]
