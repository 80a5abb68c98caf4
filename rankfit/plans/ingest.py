"""Ingest of delivered on-time CSV exports: headers, edges, quarantine, typed rows.

Input lines are ``(file_name, line_no, value)`` rows, either from the ``flight_lines``
table or read from text files with ``rankfit.sources.lines.read_numbered_lines``.

*Field reading* (used for edges, as the ranking job has always done): split on every
comma with quotes as plain characters, drop trailing empty fields, and take fields 3
and 4 (0-based) stripped of characters up to U+0020.  A line with fewer than five
fields left is *bad*: it goes to a quarantine table instead of failing the job.

*CSV reading* (``parse_flight_lines``) applies the declared schema with standard CSV
quoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfit.functions.csv import FLIGHT_CSV_FIELDS, field, field_count, flight_csv_string_schema
from rankfit.operators import graph
from rankfit.operators.pagerank import DAMPING, ROUNDS, pagerank
from rankfit.session import hadoop_path_exists, table, work_path
from rankfit.sources.lines import drop_headers, mark_headers, read_numbered_lines

MIN_FIELDS = 5
SRC_FIELD = 3
DST_FIELD = 4


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "flight_lines").select("file_name", "line_no", "value")


def fields_needed(src_index: int = SRC_FIELD, dst_index: int = DST_FIELD) -> int:
    """Fields a line must keep to yield an edge (five for the default fields 3 and 4)."""
    return max(src_index, dst_index) + 1


def classify_lines(lines: DataFrame, src_index: int = SRC_FIELD, dst_index: int = DST_FIELD) -> DataFrame:
    """``lines`` plus ``n_fields``, ``src`` and ``dst`` (NULL on bad lines).

    A line needs more fields than the larger of the two indexes.
    """
    n = field_count("value")
    good = n >= fields_needed(src_index, dst_index)
    return lines.select(
        *lines.columns,
        n.alias("n_fields"),
        F.when(good, field("value", src_index)).alias("src"),
        F.when(good, field("value", dst_index)).alias("dst"),
    )


def split_edges(
    data_lines: DataFrame, src_index: int = SRC_FIELD, dst_index: int = DST_FIELD
) -> tuple[DataFrame, DataFrame]:
    """``(edges, bad)`` from non-header lines: ``edges`` is
    ``(file_name, line_no, src, dst)``, ``bad`` is ``(file_name, line_no, value, n_fields)``."""
    needed = fields_needed(src_index, dst_index)
    classified = classify_lines(data_lines, src_index, dst_index)
    edges = classified.where(F.col("n_fields") >= needed).select("file_name", "line_no", "src", "dst")
    bad = classified.where(F.col("n_fields") < needed).select("file_name", "line_no", "value", "n_fields")
    return edges, bad


def drop_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines without any header line."""
    return drop_headers(_lines(spark, tables_dir))


def extract_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport edges of every good data line; bad lines are written to a quarantine
    table beside the job's output."""
    edges, bad = split_edges(drop_headers(_lines(spark, tables_dir)))
    bad.write.mode("overwrite").parquet(work_path(spark, "edge-quarantine"))
    return edges


def flight_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-header line that cannot yield an edge, written to a quarantine table."""
    _, bad = split_edges(drop_headers(_lines(spark, tables_dir)))
    path = work_path(spark, "line-quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows, header rows, bad rows, good rows and deliveries."""
    marked = mark_headers(_lines(spark, tables_dir)).withColumn("n_fields", field_count("value"))
    bad = (~F.col("is_header")) & (F.col("n_fields") < MIN_FIELDS)
    counts = marked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_header"), 1)).alias("header_rows"),
        F.count(F.when(bad, 1)).alias("bad_rows"),
        F.count(F.when(F.col("line_no") == 1, 1)).alias("deliveries"),
    )
    return counts.select(
        "file_name", "rows", "header_rows", "bad_rows",
        (F.col("rows") - F.col("header_rows") - F.col("bad_rows")).alias("good_rows"),
        "deliveries",
    )


def airport_adjacency_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sorted destination list per origin airport id, duplicates kept."""
    edges, _ = split_edges(drop_headers(_lines(spark, tables_dir)))
    adjacency = graph.build_adjacency(edges.select("src", "dst"))
    return adjacency.select("src", "neighbors", F.size("neighbors").cast("long").alias("n"))


def airport_ranks_from_csv_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
    staging_path: str | None = None,
) -> DataFrame:
    """The whole flight job: read the CSV files under ``input_path`` as text lines, drop
    every header, quarantine bad lines, rank airports and write the ranks.

    The files are parsed once: every non-header line is written to a staging table
    (``staging_path``, by default beside the quarantine) split into good edges and bad
    lines; the quarantine is copied from the bad part and the ranking reads the two
    edge columns of the good part.  Both outputs replace earlier output; the ranks are
    read back from ``output_path``.
    """
    staging = staging_path or f"{quarantine_path.rstrip('/')}_staging"
    lines = read_numbered_lines(spark, input_path)
    classified = classify_lines(drop_headers(lines)).withColumn(
        "status", F.when(F.col("n_fields") >= MIN_FIELDS, F.lit("edge")).otherwise(F.lit("bad"))
    )
    classified.write.mode("overwrite").partitionBy("status").parquet(staging)
    bad = _staged_part(spark, staging, "bad", "file_name string, line_no bigint, value string, n_fields int")
    bad.select("file_name", "line_no", "value", "n_fields").write.mode("overwrite").parquet(quarantine_path)
    edges = _staged_part(spark, staging, "edge", "src string, dst string").select("src", "dst")
    ranks = pagerank(edges, rounds, damping)
    ranks.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def _staged_part(spark: SparkSession, staging: str, status: str, schema: str) -> DataFrame:
    if hadoop_path_exists(spark, f"{staging}/status={status}"):
        return spark.read.parquet(f"{staging}/status={status}")
    return spark.createDataFrame([], schema)


# -- typed CSV reading ---------------------------------------------------------------

_QUOTED = r'"[^"]*(?:""[^"]*)*"'
_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
}
_INT_FIELDS = {"op_carrier_fl_num": "int", "crs_dep_time": "int", "origin_airport_id": "bigint", "dest_airport_id": "bigint"}
_DOUBLE_FIELDS = ["distance", "dep_delay", "arr_delay"]
_REQUIRED = ["fl_date", "origin_airport_id", "dest_airport_id"]
_TYPED_COLUMNS = [
    "file_name", "line_no", "fl_date", "op_carrier", "op_carrier_fl_num", "origin_airport_id",
    "dest_airport_id", "origin", "dest", "crs_dep_time", "distance", "dep_delay", "arr_delay", "cancelled",
]
_REJECTED_COLUMNS = ["file_name", "line_no", "value", "reason"]


def csv_field_count(value) -> F.Column:
    """Number of CSV fields: separators outside double-quoted sections, plus one."""
    return F.size(F.split(F.regexp_replace(value, _QUOTED, ""), ",", -1))


def judge_flight_csv(lines: DataFrame) -> DataFrame:
    """Non-header lines with their twelve declared fields, lower-cased and converted, and
    with ``reason``: the first rule a line breaks, NULL when it fits.

    The schema is declared, never inferred.
    """
    text = F.regexp_replace(F.col("value"), r"\r\z", "")
    # The parse runs inside a generator so that it is evaluated once per line: the
    # checks below reference its fields many times, and filters are not pushed (nor
    # expressions inlined) below a generator.
    parsed = F.struct(
        csv_field_count(text).alias("n_fields"),
        F.from_csv(text, flight_csv_string_schema().simpleString(), _CSV_OPTIONS).alias("f"),
    )
    raw = lines.select("file_name", "line_no", "value", F.inline(F.array(parsed)))
    typed_cols = {
        "fl_date": F.try_to_timestamp(F.col("f.fl_date"), F.lit("yyyy-MM-dd")).cast("date"),
        "op_carrier": F.col("f.op_carrier"),
        "origin": F.col("f.origin"),
        "dest": F.col("f.dest"),
        "cancelled": F.when(F.col("f.cancelled").try_cast("double") == 0.0, F.lit(False)).when(
            F.col("f.cancelled").try_cast("double") == 1.0, F.lit(True)
        ),
    }
    for name, kind in _INT_FIELDS.items():
        typed_cols[name] = F.col(f"f.{name}").try_cast(kind)
    for name in _DOUBLE_FIELDS:
        typed_cols[name] = F.col(f"f.{name}").try_cast("double")
    converted = raw.select("file_name", "line_no", "value", "n_fields", "f", *[c.alias(n) for n, c in typed_cols.items()])

    checks = [(F.col("n_fields").between(12, 13), "field_count")]
    for name in [f.lower() for f in FLIGHT_CSV_FIELDS]:
        present = F.col(f"f.{name}").isNotNull()
        if name in _REQUIRED:
            checks.append((present, f"missing_{name}"))
        if name in typed_cols and name not in ("op_carrier", "origin", "dest"):
            checks.append(((~present) | F.col(name).isNotNull(), f"bad_{name}"))
    reason = F.lit(None).cast("string")
    for ok, label in reversed(checks):
        reason = F.when(~ok, F.lit(label)).otherwise(reason)
    return converted.select(*_TYPED_COLUMNS, "value", reason.alias("reason"))


def parse_flight_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed, rejected)`` from non-header lines: the fitting lines' fields, and the others'
    ``file_name, line_no, value, reason``."""
    judged = judge_flight_csv(lines)
    return judged.where("reason IS NULL").select(*_TYPED_COLUMNS), judged.where("reason IS NOT NULL").select(*_REJECTED_COLUMNS)


def parse_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flight rows from the delivered lines; lines that do not fit the schema go
    to a quarantine table with a reason.

    Both outcomes are written in one pass, as the two partitions of one table
    (``accepted=true`` holds the typed rows, ``accepted=false`` the quarantine).
    """
    judged = judge_flight_csv(drop_headers(_lines(spark, tables_dir)))
    path = work_path(spark, "parsed-flights")
    judged.withColumn("accepted", F.col("reason").isNull()).write.mode("overwrite").partitionBy("accepted").parquet(path)
    outcome = spark.read.schema(judged.withColumn("accepted", F.lit(True)).schema).parquet(path)
    return outcome.where("accepted").select(*_TYPED_COLUMNS)


# -- reference SQL (DuckDB, tables as views) --------------------------------------------

_HEADERS_SQL = "SELECT value FROM flight_lines WHERE line_no = 1"
DROP_HEADER_SQL = f"SELECT file_name, line_no, value FROM flight_lines WHERE value NOT IN ({_HEADERS_SQL})"
_FIELDS_SQL = f"""
SELECT file_name, line_no, value,
       CASE WHEN regexp_replace(value, ',+$', '') = '' THEN 0
            ELSE len(string_split(regexp_replace(value, ',+$', ''), ',')) END::INT AS n_fields,
       string_split(regexp_replace(value, ',+$', ''), ',') AS parts
FROM ({DROP_HEADER_SQL})"""
_STRIP = "regexp_replace({}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
EXTRACT_EDGES_SQL = (
    f"SELECT file_name, line_no, {_STRIP.format('parts[4]')} AS src, {_STRIP.format('parts[5]')} AS dst "
    f"FROM ({_FIELDS_SQL}) WHERE n_fields >= 5"
)
FLIGHT_LINE_QUARANTINE_SQL = f"SELECT file_name, line_no, value, n_fields FROM ({_FIELDS_SQL}) WHERE n_fields < 5"
AIRPORT_ADJACENCY_FROM_CSV_SQL = (
    f"SELECT src, list_sort(list(dst)) AS neighbors, count(*) AS n FROM ({EXTRACT_EDGES_SQL}) GROUP BY src"
)
INGEST_FILE_AUDIT_SQL = f"""
WITH h AS ({_HEADERS_SQL}),
f AS (SELECT file_name, line_no, value IN (SELECT value FROM h) AS is_header,
             CASE WHEN regexp_replace(value, ',+$', '') = '' THEN 0
                  ELSE len(string_split(regexp_replace(value, ',+$', ''), ',')) END AS n_fields
      FROM flight_lines)
SELECT file_name, count(*) AS rows, count(*) FILTER (WHERE is_header) AS header_rows,
       count(*) FILTER (WHERE NOT is_header AND n_fields < 5) AS bad_rows,
       count(*) - count(*) FILTER (WHERE is_header) - count(*) FILTER (WHERE NOT is_header AND n_fields < 5) AS good_rows,
       count(*) FILTER (WHERE line_no = 1) AS deliveries
FROM f GROUP BY file_name"""
