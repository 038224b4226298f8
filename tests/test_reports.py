"""The report programs write every output, and each equals the query it stands for."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from podium.operators import cleaning
from podium.plans import kpis, lines, reports, sql_report
from podium.plans.precleaned import load_precleaned
from tests.frames import GOLDEN_LINES, lines_frame

# Malformed lines made up for the test: short, empty, header, decimal.
EXTRA_LINES = ["A,20,X", "", "Athlete,Age,Country,Year,Date,Sport,Gold,Silver,Bronze,Total", "A,20.0,X,2012,d,S,1,0,0,1"]


@pytest.fixture(scope="module")
def delivered(spark):
    return lines_frame(spark, GOLDEN_LINES + EXTRA_LINES)


def table(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).collect()), key=repr)


def same(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ingest_writes_clean_quarantine_and_counts(spark, delivered, scratch):
    paths = reports.ingest_medal_lines(spark, delivered, scratch)
    clean = reports.read_clean_records(spark, paths["checked"])
    assert same(clean) == same(cleaning.clean_records(delivered, keep=["file_name", "line_no"]))
    quarantine = reports.read_quarantine(spark, paths["checked"])
    assert sorted(r.reason for r in quarantine.collect()) == ["bad_integer", "bad_integer", "blank", "blank", "short", "short"]
    assert all(r.value is not None for r in quarantine.collect())
    assert table(spark, paths["counts"]) == [(20, 16, 14, 6)]
    assert os.path.isdir(os.path.join(paths["checked"], "outcome=clean", "year=2008"))


def test_ingest_counts_lines_while_writing_them(spark, delivered, scratch, monkeypatch):
    """The written table isn't read for the counts; lines may lie in several partitions and come twice."""
    monkeypatch.setattr(reports, "read_checked", None)
    paths = reports.ingest_medal_lines(spark, delivered.union(delivered).repartition(3), scratch)
    assert table(spark, paths["counts"]) == [(40, 32, 28, 12)]


def test_ingest_with_no_rejects_or_no_lines(spark, scratch):
    all_clean = reports.ingest_medal_lines(spark, lines_frame(spark, GOLDEN_LINES[:3]), os.path.join(scratch, "a"))
    assert reports.read_quarantine(spark, all_clean["checked"]).count() == 0
    assert reports.read_clean_records(spark, all_clean["checked"]).count() == 3
    empty = reports.ingest_medal_lines(spark, lines_frame(spark, []), os.path.join(scratch, "b"))
    assert reports.read_clean_records(spark, empty["checked"]).count() == 0
    assert table(spark, empty["counts"]) == [(0, 0, 0, 0)]


def test_dataframe_report_outputs(spark, delivered, scratch):
    records, outputs = reports.medal_report_dataframe(spark, delivered, scratch)
    m = cleaning.clean_records(delivered, keep=[])
    assert records.columns == list(m.columns)
    assert same(records) == same(m)
    assert table(spark, outputs["row_count_audit"]) == same(lines.row_count_audit(delivered))
    names = {*reports.RECORD_KPIS, *kpis.kpis_of_summary(kpis.games_summary(m))}
    assert len(names) == 8
    for name in names:
        assert table(spark, outputs[name]) == same(getattr(kpis, name)(m)), name
    answers = reports.read_answers(spark, outputs)
    assert {r.output: r.n for r in answers.groupBy("output").agg(F.count("*").alias("n")).collect()} == {
        name: n for name in names if (n := spark.read.parquet(outputs[name]).count())}


def test_sql_report_outputs(spark, delivered, scratch):
    records, outputs = reports.medal_report_sql(spark, delivered, scratch)
    m = cleaning.clean_records(delivered, keep=[])
    assert same(records) == same(m)
    direct = {
        "athletes_per_sport_by_count": kpis.athletes_per_sport_by_count(m),
        "medals_per_country_year": kpis.medals_per_country_year(m),
        "top_gold_athletes": kpis.top_gold_athletes(m),
        "young_gold_rows": kpis.young_gold_rows(m),
        "youngest_gold_overall": kpis.youngest_gold_overall(m),
        "medalists_count_desc": kpis.medalists_count_desc(m),
        "medalists_per_sport": kpis.medalists_per_sport(m),
        "top_country_in_sport_year": kpis.top_country_in_sport_year(m),
    }
    for name, df in direct.items():
        assert table(spark, outputs[name]) == same(df), name
    assert table(spark, outputs["row_count_audit"]) == [(20, 16, 14)]


def test_sql_kpis_of_the_summary_do_not_read_the_records(spark, delivered, scratch):
    """Five KPIs equal their readings of the records, also with no records and with counts below zero."""
    records = cleaning.clean_records(delivered, keep=[])
    # Records made up for the test: a total below zero and one sport in two cases.
    odd = records.withColumn("total", F.col("total") - 1).union(records.withColumn("sport", F.lower("sport")))
    for i, m in enumerate((odd, records.where("false"))):
        sql_report.register_view(m)
        sql_report.run_sql(spark, sql_report.GAMES_SUMMARY).write.parquet(os.path.join(scratch, str(i)))
        sql_report.register_view(spark.read.parquet(os.path.join(scratch, str(i))), sql_report.SUMMARY_VIEW)
        direct, summarized = sql_report.sql_kpis(spark), sql_report.sql_kpis(spark, summarized=True)
        assert list(summarized) == list(direct)
        for name, df in summarized.items():
            assert df.dtypes == direct[name].dtypes and df.collect() == direct[name].collect(), name


def test_sql_report_reads_the_records_four_times(spark, delivered, scratch, monkeypatch):
    """Once for the summary, and once for each KPI that needs athletes or ages."""
    plans = []
    write_all = reports._write_all
    monkeypatch.setattr(reports, "_write_all", lambda results, out: plans.extend(df._jdf.queryExecution().executedPlan().toString() for df in results.values()) or write_all(results, out))
    _, outputs = reports.medal_report_sql(spark, delivered, scratch)
    assert sum("ingest/checked" in p for p in plans) == 3
    assert sum("games_summary" in p for p in plans) == 5 and os.path.isdir(outputs["games_summary"])


def test_precleaned_report_outputs(spark, scratch):
    pre = lines_frame(spark, [v.replace(" ", "") for v in GOLDEN_LINES[:14]]).select("line_no", "value")
    records, outputs = reports.medal_report_precleaned(spark, pre, scratch)
    typed = load_precleaned(pre)
    assert same(records) == same(typed)
    for name, kpi in reports.PRECLEANED_KPIS.items():
        assert table(spark, outputs[name]) == same(kpi(typed)), name


def test_precleaned_report_fails_on_a_malformed_line(spark, scratch):
    pre = lines_frame(spark, GOLDEN_LINES[:3] + ["A,20,X"]).select("line_no", "value")
    with pytest.raises(Exception, match="malformed pre-cleaned line"):
        reports.medal_report_precleaned(spark, pre, scratch)
