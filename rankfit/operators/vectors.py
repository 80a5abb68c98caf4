"""Aggregates and generators over vector columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def vector_sum(df: DataFrame, column: str) -> DataFrame:
    """``(idx, value, n)``: element-wise sum of ``column`` over all rows.

    Shorter vectors do not contribute to later positions; ``n`` counts the vectors that
    reach ``idx``.  A NULL element makes its position's sum NULL (SQL ``sum`` would skip
    it).  Positions are few, and both sums are computed partially on the map side.
    """
    elements = df.select(F.posexplode(F.col(column)).alias("idx", "x"))
    return elements.groupBy(F.col("idx").cast("int").alias("idx")).agg(
        F.when(F.count("x") == F.count(F.lit(1)), F.sum("x")).alias("value"),
        F.count(F.lit(1)).alias("n"),
    )


# Values per generated chunk of one range; chunks are spread over tasks before they
# are expanded, so one very long range is not generated by a single task.
RANGE_CHUNK = 4096


def linear_dataset(
    specs: DataFrame,
    key: str = "spec_id",
    slope: float = 1.0,
    intercept: float = 2.0,
) -> DataFrame:
    """``(key, idx, label, features)``: rows ``(slope * x + intercept, [x, 1.0])`` for x
    over each spec's stepped range ``start, stop, step`` (stop included when reached),
    ``x = start + idx * step``.

    Specs with a NULL bound, a non-positive step or ``stop < start`` give no rows.
    """
    valid = specs.where(
        F.col("start").isNotNull() & F.col("stop").isNotNull() & F.col("step").isNotNull() & (F.col("step") > 0)
    ).select(key, "start", "step", F.floor((F.col("stop") - F.col("start")) / F.col("step")).alias("n"))
    chunks = valid.where(F.col("n") >= 0).select(
        key, "start", "step", "n",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("n") / RANGE_CHUNK))).alias("chunk"),
    )
    spread = chunks.repartition(key, "chunk")
    first = F.col("chunk") * RANGE_CHUNK
    xs = spread.select(
        key, "start", "step",
        F.explode(F.sequence(first, F.least(F.col("n"), first + (RANGE_CHUNK - 1)))).alias("i"),
    )
    x = F.col("start") + F.col("i").cast("double") * F.col("step")
    return xs.select(
        key,
        F.col("i").cast("int").alias("idx"),
        (F.lit(float(slope)) * x + F.lit(float(intercept))).alias("label"),
        F.array(x, F.lit(1.0)).alias("features"),
    )


def linear_range(spark, start: float, stop: float, step: float, slope: float = 1.0, intercept: float = 2.0) -> DataFrame:
    """``(label, features)`` rows ``(slope * x + intercept, [x, 1.0])`` for one stepped
    range (``stop`` included when reached)."""
    spec = spark.createDataFrame([(0, float(start), float(stop), float(step))], "spec_id long, start double, stop double, step double")
    return linear_dataset(spec, slope=slope, intercept=intercept).select("label", "features")
