"""Small hand-made inputs for tests: delivered lines, archive records, corrections.

All names, countries and counts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from podium.schema import ARCHIVE_SCHEMA, CORRECTIONS_SCHEMA, MEDAL_LINES_SCHEMA

RECEIVED = dt.datetime(2024, 1, 1, 12, 0, 0)

# Sixteen delivered lines covering ties, padding, case variants, a repeat and blanks.
GOLDEN_LINES = [
    "Ana,15,Arland,2008,d08,Swimming,2,0,0,2",
    "Ana,19,Arland,2012,d12,Swimming,1,1,0,2",
    "Ana,19,Arland,2012,d12,Diving,2,0,0,2",
    "Bo, 24 , Borvia ,2008,d08,Swimming,4,0,0,4",
    "Cy,15,Corland,2008,d08,Diving,1,0,0,1",
    "Di,20,Arland,2012,d12,Swimming,1,0,0,1",
    "Eli,17,Borvia,2012,d12,Wrestling,1,0,0,1",
    "Fay,28,Borvia,2012,d12,WRESTLING,0,1,1,2",
    "Gil,30,Arland,2012,d12,Wrestling,0,1,1,2",
    "Hal,26,Corland,2008,d08,Wrestling,1,2,1,4",
    "Ida,14,Corland,2012,d12,Diving,0,1,0,1",
    "Jo,22,Corland,2012,d12,Rowing,0,0,0,0",
    "Kit,25,Borvia,2008,d08,Rowing,0,0,1,1",
    "Kit,25,Borvia,2008,d08,Rowing,0,0,1,1",
    ",23,Arland,2012,d12,Rowing,1,0,0,1",
    "Lu,13,Borvia,2008,,Diving,1,0,0,1",
]


def lines_frame(spark: SparkSession, values: list[str], file_name: str = "f1.csv") -> DataFrame:
    rows = [(file_name, i + 1, RECEIVED, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MEDAL_LINES_SCHEMA)


def archive_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Archive rows as (record_id, athlete, age, country, year, sport, gold, silver, bronze, total)."""
    full = [(r[0], r[1], r[2], r[3], r[4], f"d{r[4]}", r[5], r[6], r[7], r[8], r[9], RECEIVED) for r in rows]
    return spark.createDataFrame(full, ARCHIVE_SCHEMA)


def corrections_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Corrections as (correction_id, record_id, minutes after RECEIVED, action, gold, silver, bronze, total)."""
    full = [(r[0], r[1], RECEIVED + dt.timedelta(minutes=r[2]), r[3], r[4], r[5], r[6], r[7], None) for r in rows]
    return spark.createDataFrame(full, CORRECTIONS_SCHEMA)
