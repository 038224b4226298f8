"""The report programs: ingest once, then answer every KPI from the written table.

Each report scans and parses its source once. Delivered lines are split and
checked in one pass and written once, clean records and rejected lines as
the two partitions of one table; the clean records are partitioned by year.
The KPIs then read the written table, so they prune columns and years at
the scan, the long parsing lineage is cut, and a lost executor only costs
the re-read of a few files instead of a re-parse of the source.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.operators import cleaning
from podium.plans import kpis, sql_report
from podium.plans.precleaned import load_precleaned
from podium.schema import FIELDS, MEDAL_LINES_SCHEMA, REASON_BAD_INTEGER

# The KPIs of the DataFrame program that need the records; the others come from their summary.
RECORD_KPIS = {
    "top_gold_athletes": kpis.top_gold_athletes,
    "young_gold_athletes": kpis.young_gold_athletes,
    "youngest_gold_per_year": kpis.youngest_gold_per_year,
}

# The seven KPIs of the pre-cleaned program, with true counts.
PRECLEANED_KPIS = {
    "athletes_per_sport_precleaned": kpis.athletes_per_sport,
    "medals_per_country_year_precleaned": kpis.medals_per_country_year,
    "top_gold_athlete_sports": kpis.top_gold_athlete_sports,
    "young_gold_athlete_ages": kpis.young_gold_athlete_ages,
    "medalists_key_order": kpis.medalists_key_order,
    "medalists_per_sport_precleaned": kpis.medalists_per_sport,
    "top_country_in_sport_year_precleaned": kpis.top_country_in_sport_year,
}

# Outcomes of a checked line, the partitions of the checked-lines table.
CLEAN = "clean"
REJECTED = "rejected"

# Columns of an ingest's counts table.
COUNTS = ("lines_read", "nonblank_rows", "lines_kept", "lines_rejected")


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every delivered line with its outcome, shaped for one partitioned write.

    Clean lines carry their typed fields; rejected lines carry the raw value
    and the reason instead. ``outcome`` is ``clean`` or ``rejected``. Lines read
    from text files have no ``line_no``, which is then null.
    """
    for name in ("file_name", "line_no"):
        if name not in lines.columns:
            lines = lines.withColumn(name, F.lit(None).cast(MEDAL_LINES_SCHEMA[name].dataType))
    outcomes = cleaning.line_outcomes(lines, keep=["file_name", "line_no", "value"])
    clean = F.col("reason").isNull()
    typed = [F.when(clean, F.col(c)).alias(c) for c in FIELDS]
    return outcomes.select(
        "file_name",
        "line_no",
        *typed,
        F.when(~clean, F.col("value")).alias("value"),
        "reason",
        F.when(clean, F.lit(CLEAN)).otherwise(F.lit(REJECTED)).alias("outcome"),
    )


def write_checked(checked: DataFrame, path: str, counts: Observation | None = None) -> None:
    """Write checked lines partitioned by outcome and year.

    The rows are first rebalanced on the partition columns, so each output
    folder gets a few well-sized files rather than one small file from every
    input task; adaptive execution splits a year that holds a large share
    of the rows across several tasks.

    ``counts`` receives how many lines were read, non-blank, kept and rejected.
    They are counted in the tasks that write them, where a repeated task counts once.
    """
    balanced = checked.hint("rebalance", "outcome", "year")
    if counts is not None:
        kept = F.col("outcome") == CLEAN
        balanced = balanced.observe(
            counts,
            F.count(F.lit(1)).alias("lines_read"),
            F.count_if(kept | (F.col("reason") == REASON_BAD_INTEGER)).alias("nonblank_rows"),
            F.count_if(kept).alias("lines_kept"),
            F.count_if(~kept).alias("lines_rejected"),
        )
    balanced.write.mode("overwrite").partitionBy("outcome", "year").parquet(path)


def checked_schema(spark: SparkSession) -> T.StructType:
    """Schema of the checked-lines table, partition columns included."""
    return checked_lines(spark.createDataFrame([], MEDAL_LINES_SCHEMA)).schema


def read_checked(spark: SparkSession, checked_path: str, outcome: str | None = None) -> DataFrame:
    """The checked-lines table, optionally one outcome; partition pruning skips the other.

    The schema is given, so an outcome with no lines reads as an empty table.
    """
    df = spark.read.schema(checked_schema(spark)).parquet(checked_path)
    return df if outcome is None else df.where(F.col("outcome") == outcome)


def ingest_medal_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Split, check and type delivered lines; write clean records, quarantine and counts.

    The lines are parsed once and written once, as the table ``checked``
    partitioned by outcome and year. Its ``outcome=clean`` partition is the
    clean-records table (partitioned by year), its ``outcome=rejected``
    partition the quarantine (file_name, line_no, value, reason); read them
    with :func:`read_clean_records` and :func:`read_quarantine`. The counts
    of lines read, non-blank, kept and rejected are taken while the lines are
    written, so the table isn't read again for them.
    """
    paths = {"checked": os.path.join(out_dir, "checked"), "counts": os.path.join(out_dir, "counts")}
    counts = Observation()
    write_checked(checked_lines(lines), paths["checked"], counts)
    row = [F.lit(counts.get[c]).cast("long").alias(c) for c in COUNTS]
    spark.range(1, numPartitions=1).select(*row).write.mode("overwrite").parquet(paths["counts"])
    return paths


def read_clean_records(spark: SparkSession, checked_path: str, with_line: bool = True) -> DataFrame:
    """The clean records of an ingest, with their columns in file order."""
    head = ["file_name", "line_no"] if with_line else []
    return read_checked(spark, checked_path, CLEAN).select(*head, *FIELDS)


def read_quarantine(spark: SparkSession, checked_path: str) -> DataFrame:
    """The rejected lines of an ingest: file_name, line_no, value and reason."""
    return read_checked(spark, checked_path, REJECTED).select("file_name", "line_no", "value", "reason")


def audit_from_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The before-and-after cleaning audit from an ingest's counts table."""
    counts = spark.read.parquet(counts_path)
    return counts.select(
        F.col("lines_read").alias("raw_rows"),
        "nonblank_rows",
        F.col("lines_kept").alias("clean_rows"),
    )


# Report outputs written at the same time; each is its own Spark job.
CONCURRENT_WRITES = 4


def read_answers(spark: SparkSession, outputs: dict[str, str]) -> DataFrame:
    """The written KPI tables of a report as one, led by ``output``, the name of the table; a column that one lacks is null."""
    answers = [n for n in sorted(outputs) if os.path.basename(os.path.dirname(outputs[n])) == "kpis" and n != "row_count_audit"]
    tables = [spark.read.parquet(outputs[n]).select(F.lit(n).alias("output"), "*") for n in answers]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def _write_all(results: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write every result to ``<out_dir>/<name>``, several independent jobs at a time.

    The KPI jobs of a report share no stages, so submitting them together
    keeps the cluster busy while one job waits on a small final stage.
    """
    paths = {name: os.path.join(out_dir, name) for name in results}

    def write(name: str) -> None:
        results[name].write.mode("overwrite").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        list(pool.map(write, results))
    return paths


def medal_report_dataframe(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, dict[str, str]]:
    """The DataFrame report: audit, clean and type the lines, then write the eight KPIs.

    Returns the clean records (ten columns, no line identity) and the paths
    of every written output, including ``row_count_audit``.
    """
    ingest = ingest_medal_lines(spark, lines, os.path.join(out_dir, "ingest"))
    m = read_clean_records(spark, ingest["checked"], with_line=False)
    summary = os.path.join(out_dir, "games_summary")
    kpis.games_summary(m).write.mode("overwrite").parquet(summary)
    results = {"row_count_audit": audit_from_counts(spark, ingest["counts"]), **kpis.kpis_of_summary(spark.read.parquet(summary))}
    results.update({name: kpi(m) for name, kpi in RECORD_KPIS.items()})
    written = _write_all(results, os.path.join(out_dir, "kpis"))
    return m, {**ingest, "games_summary": summary, **written}


def medal_report_sql(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, dict[str, str]]:
    """The SQL report: clean and type the lines, register them as view ``medals``, answer the KPIs in SQL.

    Five KPIs are answered over a second view, the written summary of the first.
    """
    ingest = ingest_medal_lines(spark, lines, os.path.join(out_dir, "ingest"))
    sql_report.register_view(read_clean_records(spark, ingest["checked"], with_line=False))
    summary = os.path.join(out_dir, "games_summary")
    sql_report.run_sql(spark, sql_report.GAMES_SUMMARY).write.mode("overwrite").parquet(summary)
    sql_report.register_view(spark.read.parquet(summary), sql_report.SUMMARY_VIEW)
    results = {"row_count_audit": audit_from_counts(spark, ingest["counts"])}
    results.update(sql_report.sql_kpis(spark, summarized=True))
    written = _write_all(results, os.path.join(out_dir, "kpis"))
    return spark.table(sql_report.VIEW), {**ingest, "games_summary": summary, **written}


def medal_report_precleaned(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, dict[str, str]]:
    """The pre-cleaned report: type the extract (failing on a malformed line), then write seven KPIs."""
    typed_path = os.path.join(out_dir, "precleaned_records")
    load_precleaned(lines).write.mode("overwrite").parquet(typed_path)
    typed = spark.read.parquet(typed_path)
    results = {name: kpi(typed) for name, kpi in PRECLEANED_KPIS.items()}
    written = _write_all(results, os.path.join(out_dir, "kpis"))
    return typed, {"precleaned_records": typed_path, **written}
