"""Column names and schemas of medal records.

A medal record has ten positional fields. Delivered text carries them as
comma-separated strings; the typed form turns six of them into 32-bit ints.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten positional fields of a medal line, in file order.
FIELDS = (
    "athlete",
    "age",
    "country",
    "year",
    "date",
    "sport",
    "gold",
    "silver",
    "bronze",
    "total",
)

# The six fields that hold 32-bit integers in a typed record.
INT_FIELDS = ("age", "year", "gold", "silver", "bronze", "total")

# Header names a delivered file may start with, compared without regard to case.
HEADER_FIELDS = (
    "Athlete",
    "Age",
    "Country",
    "Year",
    "Date",
    "Sport",
    "Gold",
    "Silver",
    "Bronze",
    "Total",
)

# Reasons a delivered line yields no clean record, in the order they are tested.
REASON_SHORT = "short"
REASON_BLANK = "blank"
REASON_BAD_INTEGER = "bad_integer"


def field_type(name: str) -> T.DataType:
    return T.IntegerType() if name in INT_FIELDS else T.StringType()


RECORD_SCHEMA = T.StructType([T.StructField(c, field_type(c)) for c in FIELDS])

MEDAL_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType())]
    + list(RECORD_SCHEMA.fields)
    + [T.StructField("loaded_at", T.TimestampType())]
)

CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("correction_id", T.LongType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("gold", T.IntegerType()),
        T.StructField("silver", T.IntegerType()),
        T.StructField("bronze", T.IntegerType()),
        T.StructField("total", T.IntegerType()),
        T.StructField("note", T.StringType()),
    ]
)
