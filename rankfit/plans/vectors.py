"""Vector arithmetic jobs over ``vector_pairs``, ``range_specs`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfit.functions import vectors as V
from rankfit.operators import vectors as ops
from rankfit.session import table


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "vector_pairs")


def vector_multiply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element-wise product of each pair."""
    return _pairs(spark, tables_dir).select("pair_id", V.vector_multiply("a", "b").alias("result"))


def vector_subtract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element-wise ``a - b`` of each pair."""
    return _pairs(spark, tables_dir).select("pair_id", V.vector_subtract("a", "b").alias("result"))


def vector_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element-wise ``a + b`` of each pair."""
    return _pairs(spark, tables_dir).select("pair_id", V.vector_add("a", "b").alias("result"))


def vector_dot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dot product of each pair."""
    return _pairs(spark, tables_dir).select("pair_id", V.vector_dot("a", "b").alias("dot"))


def vector_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's ``a`` multiplied by its scalar ``k``."""
    return _pairs(spark, tables_dir).select("pair_id", V.vector_scale("k", "a").alias("result"))


def vector_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's elements zipped, and the ``b`` field of zipped element 2."""
    zipped = V.vector_zip("a", "b")
    return _pairs(spark, tables_dir).select(
        "pair_id", zipped.alias("zipped"), F.get(zipped, 2).getField("b").alias("third_b")
    )


def vector_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stepped vector of every requested range."""
    return table(spark, tables_dir, "range_specs").select(
        "spec_id", V.vector_range("start", "stop", "step").alias("values")
    )


def vector_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element-wise sum of every pair's ``a``."""
    return ops.vector_sum(_pairs(spark, tables_dir), "a")


def linear_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows ``(x + 2, [x, 1.0])`` over every requested range."""
    return ops.linear_dataset(table(spark, tables_dir, "range_specs"))


def embedding_neighbor_dot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dot product of each embedding with the one whose id is one higher."""
    emb = table(spark, tables_dir, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("v")
    )
    nxt = emb.select((F.col("vec_id") - 1).alias("vec_id"), F.col("v").alias("w"))
    return emb.join(nxt, "vec_id").select("vec_id", V.vector_dot("v", "w").alias("dot"))


# -- reference SQL (DuckDB, tables as views) --------------------------------------------


def _elementwise_sql(op: str) -> str:
    return (
        "SELECT pair_id, CASE WHEN a IS NULL OR b IS NULL THEN NULL ELSE "
        f"list_transform(range(least(len(a), len(b))), lambda i: a[i + 1] {op} b[i + 1])::DOUBLE[] END AS result "
        "FROM vector_pairs"
    )


VECTOR_MULTIPLY_SQL = _elementwise_sql("*")
VECTOR_SUBTRACT_SQL = _elementwise_sql("-")
VECTOR_ADD_SQL = _elementwise_sql("+")
VECTOR_DOT_SQL = """
SELECT pair_id, CASE WHEN p IS NULL OR len(p) = 0 OR list_bool_or(list_transform(p, lambda x: x IS NULL)) THEN NULL
       ELSE list_reduce(p, lambda x, y: x + y) END AS dot
FROM (SELECT pair_id, CASE WHEN a IS NULL OR b IS NULL THEN NULL ELSE
      list_transform(range(least(len(a), len(b))), lambda i: a[i + 1] * b[i + 1]) END AS p FROM vector_pairs)"""
VECTOR_SCALE_SQL = (
    "SELECT pair_id, CASE WHEN k IS NULL OR a IS NULL THEN NULL ELSE list_transform(a, lambda x: k * x)::DOUBLE[] END "
    "AS result FROM vector_pairs"
)
VECTOR_ZIP_SQL = """
SELECT pair_id, z AS zipped, CASE WHEN len(z) >= 3 THEN z[3].b END AS third_b
FROM (SELECT pair_id, CASE WHEN a IS NULL OR b IS NULL THEN NULL ELSE
      list_transform(range(least(len(a), len(b))), lambda i: {'a': a[i + 1], 'b': b[i + 1]}) END AS z FROM vector_pairs)"""
VECTOR_RANGE_SQL = """
SELECT spec_id, CASE WHEN start IS NULL OR stop IS NULL OR step IS NULL OR step <= 0 THEN NULL
       WHEN floor((stop - start) / step) < 0 THEN []::DOUBLE[]
       ELSE list_transform(range(floor((stop - start) / step)::BIGINT + 1), lambda i: start + i::DOUBLE * step) END AS values
FROM range_specs"""
VECTOR_SUM_SQL = """
SELECT (i - 1)::INT AS idx, CASE WHEN count(x) = count(*) THEN sum(x) END AS value, count(*) AS n
FROM (SELECT unnest(a) AS x, unnest(range(1, len(a) + 1)) AS i FROM vector_pairs WHERE a IS NOT NULL)
GROUP BY i"""
LINEAR_DATASET_SQL = f"""
SELECT spec_id, (i - 1)::INT AS idx, 1.0 * x + 2.0 AS label, [x, 1.0] AS features
FROM (SELECT spec_id, unnest(values) AS x, unnest(range(1, len(values) + 1)) AS i FROM ({VECTOR_RANGE_SQL}) WHERE len(values) > 0)"""
EMBEDDING_NEIGHBOR_DOT_SQL = """
SELECT vec_id, CASE WHEN p IS NULL OR len(p) = 0 OR list_bool_or(list_transform(p, lambda x: x IS NULL)) THEN NULL
       ELSE list_reduce(p, lambda x, y: x + y) END AS dot
FROM (SELECT e.vec_id, CASE WHEN e.embedding IS NULL OR f.embedding IS NULL THEN NULL ELSE
      list_transform(range(least(len(e.embedding), len(f.embedding))),
                     lambda i: e.embedding[i + 1]::DOUBLE * f.embedding[i + 1]::DOUBLE) END AS p
      FROM embeddings e JOIN embeddings f ON f.vec_id = e.vec_id + 1)"""
