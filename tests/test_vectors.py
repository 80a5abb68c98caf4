"""Vector column functions: worked examples, unequal lengths, NULLs and IEEE values."""

import math

import pytest
from pyspark.sql import functions as F

from rankfit.functions import vectors as V
from rankfit.operators.vectors import linear_dataset, vector_sum


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_worked_example(spark):
    df = spark.range(1).select(V.vector_range(1, 30, 3).alias("x"), V.vector_range(1, 20, 2).alias("y"))
    r = df.select(
        "x", "y", V.vector_multiply("x", "y").alias("m"), V.vector_dot("x", "y").alias("d"),
        V.vector_scale(5.0, "x").alias("s"), V.vector_subtract("x", "y").alias("sub"),
        V.vector_add("x", "y").alias("add"), F.get(V.vector_zip("x", "y"), 2).getField("b").alias("z"),
    ).first()
    assert r.x == [1, 4, 7, 10, 13, 16, 19, 22, 25, 28]
    assert r.y == [1, 3, 5, 7, 9, 11, 13, 15, 17, 19]
    assert r.m == [1, 12, 35, 70, 117, 176, 247, 330, 425, 532]
    assert r.d == 1945
    assert r.s == [5, 20, 35, 50, 65, 80, 95, 110, 125, 140]
    assert r.sub == [0, 1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert r.add == [2, 7, 12, 17, 22, 27, 32, 37, 42, 47]
    assert r.z == 5


SCHEMA = "a array<double>, b array<double>"


def test_unequal_lengths_truncate_and_empty_gives_empty(spark):
    rows = [([1.0, 2.0, 3.0], [1.0, 2.0]), ([], []), ([1.0], [])]
    assert one(spark, V.vector_add("a", "b"), rows, SCHEMA) == [[2.0, 4.0], [], []]
    assert one(spark, V.vector_dot("a", "b"), rows, SCHEMA) == [5.0, None, None]


def test_nulls_propagate(spark):
    rows = [(None, [1.0]), ([1.0, None], [2.0, 3.0]), ([2.0], None)]
    assert one(spark, V.vector_multiply("a", "b"), rows, SCHEMA) == [None, [2.0, None], None]
    assert one(spark, V.vector_dot("a", "b"), rows, SCHEMA) == [None, None, None]
    zipped = one(spark, V.vector_zip("a", "b"), rows, SCHEMA)
    assert zipped[0] is None and zipped[1][1].a is None and zipped[1][1].b == 3.0


def test_ieee_values(spark):
    rows = [([math.inf, 1.0], [-math.inf, 2.0]), ([0.0], [math.inf])]
    dots = one(spark, V.vector_dot("a", "b"), rows, SCHEMA)
    assert dots[0] == -math.inf
    assert math.isnan(dots[1])
    scaled = one(spark, V.vector_scale(F.col("k"), "a"), [(0.0, [math.inf]), (None, [1.0])], "k double, a array<double>")
    assert math.isnan(scaled[0][0]) and scaled[1] is None


def test_vector_range_edges(spark):
    rows = [(1.0, 0.0, 1.0), (1.0, 1.0, 1.0), (0.0, 1.0, 0.0), (0.0, 1.0, -1.0), (None, 1.0, 1.0), (0.0, 1.0, 0.25)]
    got = one(spark, V.vector_range("start", "stop", "step"), rows, "start double, stop double, step double")
    assert got == [[], [1.0], None, None, None, [0.0, 0.25, 0.5, 0.75, 1.0]]


def test_vector_sum_marks_null_positions(spark):
    df = spark.createDataFrame([([1.0, 2.0, None],), ([3.0],), (None,), ([],)], "a array<double>")
    got = {r.idx: (r.value, r.n) for r in vector_sum(df, "a").collect()}
    assert got == {0: (4.0, 2), 1: (2.0, 1), 2: (None, 1)}


def test_linear_dataset(spark):
    specs = spark.createDataFrame([(1, 1.0, 19.0, 2.0), (2, 3.0, 1.0, 1.0), (3, 0.0, 1.0, 0.0)],
                                  "spec_id long, start double, stop double, step double")
    rows = sorted((r.spec_id, r.idx, r.label, r.features) for r in linear_dataset(specs).collect())
    assert [r[2] for r in rows] == [x + 2.0 for x in range(1, 20, 2)]
    assert rows[0] == (1, 0, 3.0, [1.0, 1.0])
