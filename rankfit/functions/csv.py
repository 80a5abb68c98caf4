"""Column expressions for delimited flight lines.

Two readings of a line are supported:

* the *field* reading used to pull airport ids out of raw lines: split on every comma
  (quotes are ordinary characters), drop trailing empty fields, and strip every
  character up to U+0020 from both ends of a kept field;
* standard CSV parsing with a declared schema, in ``parse_flight_csv``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters stripped from both ends of an id field: U+0000 to U+0020 inclusive.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# The header of the delivered on-time files, in field order.
FLIGHT_CSV_FIELDS = [
    "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID",
    "ORIGIN", "DEST", "CRS_DEP_TIME", "DISTANCE", "DEP_DELAY", "ARR_DELAY", "CANCELLED",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_trailing_empty_fields(value: Column | str) -> Column:
    """The line with its trailing commas removed, so that splitting it drops trailing
    empty fields."""
    return F.regexp_replace(_col(value), r",+\z", "")


def field_count(value: Column | str) -> Column:
    """Number of comma-separated fields once trailing empty fields are dropped; an
    empty line (or one of commas only) has none."""
    kept = without_trailing_empty_fields(value)
    return F.when(kept == "", F.lit(0)).otherwise(F.size(F.split(kept, ",", -1)))


def strip_control(value: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends (tabs and CR included, no-break
    spaces kept)."""
    return F.regexp_replace(_col(value), _EDGE_CONTROL, "")


def field(value: Column | str, index: int) -> Column:
    """The 0-based field ``index`` of the line, stripped; NULL when the line is short."""
    parts = F.split(without_trailing_empty_fields(value), ",", -1)
    return strip_control(F.get(parts, index))


def flight_csv_string_schema(extra: int = 2) -> T.StructType:
    """All-string schema for CSV parsing: the twelve declared fields, the optional note,
    and ``extra`` guard columns that reveal lines with too many fields."""
    names = [f.lower() for f in FLIGHT_CSV_FIELDS] + ["note"] + [f"_extra{i}" for i in range(extra)]
    return T.StructType([T.StructField(n, T.StringType()) for n in names])
