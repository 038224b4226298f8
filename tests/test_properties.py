"""Relations that must hold between queries, on the odd tables and at the smallest scale."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from podium import queries as q
from podium.operators import cleaning
from podium.plans import insights, kpis, lines, sql_report

FOLDERS = ["sf0.001", "odd"]


def one(df):
    return df.collect()[0][0]


@pytest.fixture(params=FOLDERS)
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_kpi4_readings_are_ordered(spark, tables):
    m = q.clean(spark, tables)
    assert one(kpis.young_gold_athletes(m)) <= one(kpis.young_gold_athlete_ages(m)) <= one(kpis.young_gold_rows(m))


def test_kpi6_summed_by_sport_is_kpi7(spark, tables):
    m = q.clean(spark, tables)
    summed = kpis.medalists_count_asc(m).groupBy("sport").agg(F.sum("athlete_count").alias("n"))
    per_sport = kpis.medalists_per_sport(m)
    assert {r.sport: r.n for r in summed.collect()} == {r.sport: r.athlete_count for r in per_sport.collect()}


def test_counts_add_up(spark, tables):
    m = q.clean(spark, tables)
    audit = q.row_count_audit(spark, tables).collect()[0]
    assert audit.raw_rows >= audit.nonblank_rows >= audit.clean_rows
    assert kpis.athletes_per_sport(m).agg(F.sum("athlete_count")).collect()[0][0] == audit.clean_rows
    names = kpis.athlete_name_counts(m).groupBy("sport").agg(F.sum("records").alias("n"))
    assert {r.sport: r.n for r in names.collect()} == {r.sport: r.athlete_count for r in kpis.athletes_per_sport(m).collect()}
    by_file = q.audit_by_file(spark, tables).agg(F.sum("lines"), F.sum("clean_rows"), F.sum("rejected_rows")).collect()[0]
    assert tuple(by_file) == (audit.raw_rows, audit.clean_rows, audit.raw_rows - audit.clean_rows)
    young = insights.medals_by_age(m).where("age < 20").agg(F.sum("gold_rows")).collect()[0][0] or 0
    assert young == one(kpis.young_gold_rows(m))


def test_clean_and_rejected_cover_every_line_once(spark, tables):
    all_lines = q.medal_lines(spark, tables).select("file_name", "line_no")
    clean = q.clean(spark, tables, keep=["file_name", "line_no"]).select("file_name", "line_no")
    rejected = q.validate_medal_lines(spark, tables).select("file_name", "line_no")
    both = clean.unionAll(rejected)
    assert both.count() == all_lines.count()
    assert both.subtract(all_lines).count() == 0 and all_lines.subtract(both).count() == 0


def test_results_do_not_depend_on_partitioning(spark, tables):
    lines_df = q.medal_lines(spark, tables)
    a = kpis.medals_per_country_year(cleaning.clean_records(lines_df, keep=[])).collect()
    b = kpis.medals_per_country_year(cleaning.clean_records(lines_df.repartition(7, "value"), keep=[])).collect()
    assert a == b
    y1 = kpis.youngest_gold_per_year(cleaning.clean_records(lines_df, keep=[])).collect()
    y2 = kpis.youngest_gold_per_year(cleaning.clean_records(lines_df.repartition(5), keep=[])).collect()
    assert y1 == y2


def test_top_country_per_sport_year_agrees_with_kpi8(spark, tables):
    m = q.clean(spark, tables)
    every = insights.top_country_per_sport_year(m).where("sport = 'wrestling' AND year = 2012").select("country", "total_medals")
    assert every.collect() == kpis.top_country_in_sport_year(m).collect()


def test_approximate_counts_within_five_percent(spark, tables):
    m = q.clean(spark, tables)
    for key, fn in [("sport", insights.approx_distinct_athletes_per_sport), ("country", insights.approx_distinct_athletes_per_country)]:
        exact = {r[0]: r[1] for r in m.groupBy(key).agg(F.count_distinct("athlete")).collect()}
        approx = {r[0]: r[1] for r in fn(m).collect()}
        assert set(exact) == set(approx)
        for k, n in exact.items():
            assert abs(approx[k] - n) <= 0.05 * n
    exact_young = one(kpis.young_gold_athletes(m))
    assert abs(one(insights.approx_young_gold_athletes(m)) - exact_young) <= 0.05 * exact_young


def test_approximate_median_within_five_percent(spark, tables):
    m = q.clean(spark, tables)
    ages = {}
    for r in m.where("gold >= 1").select("sport", "age").collect():
        ages.setdefault(r.sport, []).append(r.age)
    approx = {r.sport: r.median_age for r in insights.approx_median_age_by_sport(m).collect()}
    assert set(approx) == set(ages)
    for sport, values in ages.items():
        values.sort()
        lower_median = values[(len(values) + 1) // 2 - 1]
        assert abs(approx[sport] - lower_median) <= 0.05 * abs(lower_median)


def test_preview_is_first_twenty_clean_lines(spark, tables):
    got = [(r.file_name, r.line_no) for r in q.preview_rows(spark, tables).collect()]
    keys = sorted((r.file_name, r.line_no) for r in q.clean(spark, tables, keep=["file_name", "line_no"]).collect())
    assert got == keys[:20]


def test_duplicate_lines_counts(spark, tables):
    dup = lines.duplicate_lines(q.medal_lines(spark, tables))
    assert dup.where("occurrences < 2 OR files < 1 OR files > occurrences").count() == 0


def test_sql_readings_agree_with_dataframe_readings(spark, tables):
    m = q.clean(spark, tables)
    sql_report.register_view(m)
    results = sql_report.sql_kpis(spark)
    pairs = {
        "athletes_per_sport_by_count": kpis.athletes_per_sport_by_count(m),
        "medals_per_country_year": kpis.medals_per_country_year(m),
        "top_gold_athletes": kpis.top_gold_athletes(m),
        "young_gold_rows": kpis.young_gold_rows(m),
        "youngest_gold_overall": kpis.youngest_gold_overall(m),
        "medalists_count_desc": kpis.medalists_count_desc(m),
        "medalists_per_sport": kpis.medalists_per_sport(m),
        "top_country_in_sport_year": kpis.top_country_in_sport_year(m),
    }
    for name, df in pairs.items():
        assert results[name].collect() == df.collect(), name
