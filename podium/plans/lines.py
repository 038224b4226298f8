"""Plans over the delivered lines themselves: audits, rejects, repeats and previews.

All of them are built on :func:`podium.operators.cleaning.line_outcomes`, so
each line is split once and every audit agrees with the clean records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators import cleaning
from podium.operators.grouping import top_k
from podium.schema import HEADER_FIELDS, REASON_BAD_INTEGER


def _clean() -> F.Column:
    return F.col("reason").isNull()


def row_count_audit(lines: DataFrame) -> DataFrame:
    """One row: all lines, lines with ten non-empty fields, and clean records.

    A line is non-blank when it is clean or fails only the integer rule, so
    the three counts come from one pass with ``raw_rows >= nonblank_rows >=
    clean_rows``.
    """
    outcomes = cleaning.line_outcomes(lines, keep=[]).select("reason")
    nonblank = _clean() | (F.col("reason") == REASON_BAD_INTEGER)
    return outcomes.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(nonblank).alias("nonblank_rows"),
        F.count_if(_clean()).alias("clean_rows"),
    )


# The header names as the first ten pieces of a line, in any case, each with or without padding.
HEADER_LINE = "(?i)^" + ",".join(rf"[\x00-\x20]*{name}[\x00-\x20]*" for name in HEADER_FIELDS) + r"(,|\z)"


def is_header_line() -> F.Column:
    """True for a line whose first ten fields are the header names, in any case."""
    return F.rlike(F.col("value"), F.lit(HEADER_LINE))


def audit_by_file(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines read, clean records kept, lines rejected, and a header flag.

    The header is looked for in the whole line. Comparing all ten fields
    makes the generated code of this audit too long for the JVM to compile,
    and lines are then read several times slower.
    """
    header = (F.col("line_no") == 1) & is_header_line()
    outcomes = cleaning.line_outcomes(lines.withColumn("header", header), keep=["file_name", "received_at", "header"])
    return outcomes.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(_clean()).alias("clean_rows"),
        F.count_if(~_clean()).alias("rejected_rows"),
        F.coalesce(F.bool_or("header"), F.lit(False)).alias("has_header"),
    )


def validate_medal_lines(lines: DataFrame) -> DataFrame:
    """Every line that yields no clean record, with the first reason it fails."""
    return cleaning.rejected_lines(lines, keep=["file_name", "line_no"])


def quarantine_by_reason(lines: DataFrame) -> DataFrame:
    """Rejected lines counted per delivered file and reason, to show which deliveries carry which faults."""
    rejected = cleaning.rejected_lines(lines, keep=["file_name"])
    return rejected.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines")).orderBy("file_name", "reason")


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Exact line values carried by two or more lines, with how often, in how many files, and when first.

    Lines are first reduced per (value, file) so that a value repeated many
    times is combined before it is shuffled by value.
    """
    per_file = lines.groupBy("value", "file_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first_received")
    )
    per_value = per_file.groupBy("value").agg(
        F.sum("n").alias("occurrences"),
        F.count(F.lit(1)).alias("files"),
        F.min("first_received").alias("first_received"),
    )
    return per_value.where(F.col("occurrences") >= 2)


def preview_rows(records: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` clean records in delivery order (file name, then line number)."""
    return top_k(records, ["file_name", "line_no"], n)


def total_mismatch_rows(records: DataFrame) -> DataFrame:
    """Clean records whose recorded total differs from gold + silver + bronze."""
    medal_sum = F.col("gold").cast("long") + F.col("silver").cast("long") + F.col("bronze").cast("long")
    diff = F.col("total").cast("long") - medal_sum
    return records.select("file_name", "line_no", "athlete", "gold", "silver", "bronze", "total", diff.alias("diff")).where(
        F.col("diff") != 0
    )
