"""Text lines of delivered files, and the header rule for flight CSV exports.

``read_lines`` reads a folder of UTF-8 text files into one row per line.  Lines end at
``\\n``, ``\\r\\n`` or a lone ``\\r``; the ending is not part of the value, and a final
ending does not start an extra empty line.  Files are read in splits, so a file of any size
is shared by many tasks; lines are numbered by what the splits before theirs hold.

Spark's text source drops a byte-order mark at the start of a file.  Here it is put back, so
that a file's first line reads exactly as delivered: a file that is longer than its lines
together had one.  Compressed files don't get it back, since their lines don't tell their size.

A *header* is any line whose text equals line 1 of any file.  Header values are few
(at most one per file), so they are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfit.session import DEFAULT_BROADCAST_MAX_ROWS, bounded_broadcast, checkpointed

_MARK = "\ufeff"
_COMPRESSED = r"\.(gz|bz2|zst|lz4|snappy|deflate)$"
# What a text source that ends lines at a newline gives, batch or stream: the line, the bytes
# it takes up, and where its split lies.
SPLIT_LINES = [
    "_metadata.file_path AS file_name", "_metadata.file_size AS file_size", "_metadata.file_block_start AS split",
    "octet_length(value) + 1 AS bytes", "value",
]


def _split_at_returns(lines: DataFrame) -> DataFrame:
    """Lines that end at a carriage return as well; the first of each keeps the bytes of all."""
    whole = r"IF(endswith(value, '\r'), substring(value, 1, length(value) - 1), value)"
    parts = lines.select("file_name", "file_size", "split", "bytes", F.posexplode(F.split(F.expr(whole), "\r")).alias("part", "value"))
    return parts.withColumn("bytes", F.when(F.col("part") == 0, F.col("bytes")).otherwise(0)).drop("part")


def number_lines(split_lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, value)`` from the columns `SPLIT_LINES`; ``line_no`` starts at 1.

    The files are read twice, first to count the lines of each split.
    """
    # Within a task the rows of a split come one after another, so ids count its lines.
    rows = split_lines.withColumn("place", F.monotonically_increasing_id())
    splits = rows.groupBy("file_name", "split").agg(
        F.count("*").alias("n"), F.min("place").alias("first"), F.sum("bytes").alias("bytes"), F.max("file_size").alias("file_size")
    )
    file = Window.partitionBy("file_name")
    earlier = file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # The last line may lack its newline, so a longer file exceeds its lines by two or three bytes.
    marked = (F.col("file_size") - F.sum("bytes").over(file) >= 2) & ~F.col("file_name").rlike(_COMPRESSED)
    starts = splits.select("file_name", "split", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), marked.alias("marked"))
    side, _ = bounded_broadcast(checkpointed(starts))
    number = F.col("place") - F.col("first") + F.col("before") + 1
    value = F.when((number == 1) & F.col("marked"), F.concat(F.lit(_MARK), "value")).otherwise(F.col("value"))
    return rows.join(side, ["file_name", "split"]).select("file_name", number.alias("line_no"), value.alias("value"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, value)`` for every line of every file under ``path``."""
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    return number_lines(_split_at_returns(lines.selectExpr(*SPLIT_LINES)))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(value)``: one row per line of every text file under ``path``."""
    return read_numbered_lines(spark, path).select("value")


def header_values(lines: DataFrame) -> DataFrame:
    """Distinct texts of line 1 of every file: ``(header)``."""
    return lines.where(F.col("line_no") == 1).select(F.col("value").alias("header")).distinct()


def _headers_side(lines: DataFrame, max_rows: int) -> DataFrame:
    side, _ = bounded_broadcast(header_values(lines), max_rows)
    return side


def drop_headers(lines: DataFrame, max_header_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows of ``(file_name, line_no, value)`` whose text is not a header, wherever in
    the file it occurs; repeated rows stay repeated."""
    headers = _headers_side(lines, max_header_rows)
    return lines.join(headers, lines["value"] == headers["header"], "left_anti")


def mark_headers(lines: DataFrame, max_header_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """``lines`` plus a boolean ``is_header``."""
    headers = _headers_side(lines, max_header_rows).withColumn("is_header", F.lit(True))
    joined = lines.join(headers, lines["value"] == headers["header"], "left")
    return joined.select(*lines.columns, F.coalesce(F.col("is_header"), F.lit(False)).alias("is_header"))
