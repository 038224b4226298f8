"""Physical plans: built-in expressions only, one split per line, pruned scans, ordered takes."""

from __future__ import annotations

import inspect
import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from podium import queries as q
from podium.operators.grouping import global_rank
from podium.plans import archive, kpis, lines, reports
from podium.schema import HEADER_FIELDS
from tests.frames import lines_frame

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
READS_TABLES = [
    f
    for name, f in inspect.getmembers(q, inspect.isfunction)
    if f.__module__ == q.__name__
    and name not in {"apply_medal_corrections", "ingest_medal_lines", "medal_report_dataframe", "medal_report_sql", "medal_report_precleaned"}
    and "tables_dir" in inspect.signature(f).parameters
    and len(inspect.signature(f).parameters) == 2
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("query", READS_TABLES, ids=[f.__name__ for f in READS_TABLES])
def test_no_python_on_the_data_path(spark, tables, query):
    text = plan(query(spark, tables))
    assert not any(node in text for node in PYTHON_NODES)


def test_each_line_is_split_once_and_only_value_is_read(spark, tables):
    text = plan(q.medals_per_country_year(spark, tables))
    assert text.count("split(") == 1
    assert "ReadSchema: struct<value:string>" in text


def test_top_k_is_an_ordered_take(spark, tables):
    assert "TakeOrderedAndProject" in plan(q.top_gold_athletes(spark, tables))
    assert "TakeOrderedAndProject" in plan(q.youngest_gold_overall(spark, tables))


def test_aggregates_combine_before_the_shuffle(spark, tables):
    text = plan(q.medals_per_country_year(spark, tables))
    assert "partial_sum" in text


def test_youngest_per_year_and_medal_table_parse_lines_once(spark, tables):
    """Both store the few rows they compare, so the returned plan no longer reads the raw lines."""
    for query in (q.youngest_gold_per_year, q.youngest_gold_per_year_sport, q.medal_table_by_country):
        text = plan(query(spark, tables))
        assert "split(" not in text and "Scan ExistingRDD" in text


def test_report_reads_prune_years_and_columns(spark, tables, scratch):
    lines = q.medal_lines(spark, tables)
    paths = reports.ingest_medal_lines(spark, lines, scratch)
    m = reports.read_clean_records(spark, paths["checked"], with_line=False)
    text = plan(kpis.top_country_in_sport_year(m))
    partition_filters = text.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "= 2012)" in partition_filters and "= clean)" in partition_filters
    assert "ReadSchema: struct<country:string,sport:string,total:int>" in text


def test_global_rank_matches_a_single_window(spark):
    # Scores made up for the test, with ties inside and across range boundaries.
    df = spark.createDataFrame([(i, (i * 7) % 13, (i * 3) % 5) for i in range(300)], "id int, a int, b int")
    order = [F.desc("a"), F.asc("b")]
    expected = {r.id: r.r for r in df.withColumn("r", F.rank().over(Window.orderBy(*order))).collect()}
    for parts in (1, 3, 8):
        got = {r.id: r.r for r in global_rank(df, order, "r", parts).collect()}
        assert got == expected
    # The range partitions are stored, so both halves of the plan see the same ones.
    assert plan(global_rank(df, order, "r", 4)).count("Scan ExistingRDD") == 2


def test_global_rank_of_many_rows(spark):
    """More rows than range partitioning samples."""
    df = spark.range(100_000).select("id", F.pmod(F.xxhash64("id"), F.lit(60_000)).alias("a"))
    got = global_rank(df, [F.desc("a")], "r", 8).join(df.withColumn("e", F.rank().over(Window.orderBy(F.desc("a")))), ["id", "a"])
    assert got.count() == 100_000 and got.where("r != e").count() == 0


def test_global_rank_without_ties_numbers_sorted_rows(spark):
    df = spark.range(100_000).select("id", (F.col("id") % 1000).alias("a"))
    for parts in (None, 8):
        got = global_rank(df, [F.desc("a"), F.asc("id")], "r", parts, ties=False)
        assert got.columns == ["id", "a", "r"] and "rank(" not in plan(got)
        assert got.count() == 100_000 and got.where(F.col("r") != (999 - F.col("a")) * 100 + F.floor(F.col("id") / 1000) + 1).count() == 0


def test_known_records_are_dropped_before_lines_are_compared(spark, tables):
    """Otherwise the tasks that read the lines sort all of them."""
    clean = q.clean(spark, tables, keep=["file_name", "line_no", "received_at"])
    text = plan(archive.new_records(q.records_table(spark, tables), clean))
    above, below = text.split("LeftAnti", 1)
    assert "Aggregate" in above and "Aggregate" not in below


def test_reconciliation_aggregates_both_sides_before_the_join(spark, tables):
    text = plan(q.archive_reconciliation(spark, tables))
    assert "FullOuter" in text
    join_at = text.index("FullOuter")
    assert text.count("partial_count", join_at) == 2


def test_summary_cube_pools_sums_not_records(spark, tables):
    """No row is copied for each subtotal while it still has an athlete's name."""
    text = q.medal_summary_cube(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    expands = [line for line in text.splitlines() if "Expand [" in line]
    assert expands and not any("athlete" in line for line in expands)


def test_distinct_records_are_compared_as_one_text(spark, tables):
    text = q.clean_by_except(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line.split("Aggregate [", 1)[1].split("]")[0] for line in text.splitlines() if "Aggregate [" in line]
    assert len(grouped) == 1 and "," not in grouped[0]


def test_file_audit_stays_within_what_the_jvm_compiles(spark, capsys):
    """The JVM interprets methods above 8,000 bytes of code instead of compiling them."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines.audit_by_file(lines_frame(spark, ["Ana,20,B,2008,d,Rowing,1,0,0,1"])).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


@pytest.mark.parametrize(
    ("line", "header"),
    [
        (",".join(HEADER_FIELDS), True),
        (" , ".join(HEADER_FIELDS).upper() + "\t,more", True),
        (",".join(HEADER_FIELDS[:9]), False),
        (",".join(HEADER_FIELDS) + "s", False),
        (",".join(HEADER_FIELDS) + "\u00a0", False),
    ],
)
def test_header_lines(spark, line, header):
    assert [r.has_header for r in lines.audit_by_file(lines_frame(spark, [line])).collect()] == [header]
