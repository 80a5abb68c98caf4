"""Merge batches into a table that keeps the latest row per key.

A merge only adds: each batch is written to a folder of its own, reduced to its latest row
per key, and the latest row of all batches is picked on reading.  So a merge costs what its
batch costs, whatever the size of the table, and no file that holds accepted rows is ever
rewritten.  A merge that stops half-way leaves the table as it was; repeating it under the
same name replaces what it left.  Applying a batch twice, or batches in any order, gives the
same table, because "latest per key" does not depend on order or repetition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rankfit.session import hadoop_path_exists
from rankfit.sources.flights import latest_by_key


def upsert_latest(batch: DataFrame, table_path: str, key: str, order: str, name: str | None = None) -> None:
    """Merge ``batch`` into the table at ``table_path``, which is created when absent.

    ``name`` identifies the batch, so that a repeated merge replaces its own earlier try.
    """
    latest = latest_by_key(batch, key, order).select(*batch.columns)
    latest.write.mode("overwrite").parquet(f"{table_path}/batch={name or uuid.uuid4().hex}")


def read_latest_table(spark: SparkSession, table_path: str, key: str, order: str, schema) -> DataFrame:
    """The latest row per key of everything merged; no rows when nothing was."""
    if not hadoop_path_exists(spark, table_path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(f"{table_path}/batch=*")
    return latest_by_key(rows, key, order).select(*rows.columns)
