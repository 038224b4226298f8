"""Exact rows and order of every KPI reading on the sixteen-line golden table."""

from __future__ import annotations

import pytest

from podium.operators import cleaning
from podium.plans import insights, kpis, lines, sql_report
from tests.frames import GOLDEN_LINES, lines_frame


@pytest.fixture(scope="module")
def golden(spark):
    return lines_frame(spark, GOLDEN_LINES)


@pytest.fixture(scope="module")
def m(golden):
    return cleaning.clean_records(golden, keep=[])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_audit(golden):
    assert rows(lines.row_count_audit(golden)) == [(16, 14, 14)]


def test_kpi1(m):
    expected = [("Diving", 3), ("Rowing", 3), ("Swimming", 4), ("WRESTLING", 1), ("Wrestling", 3)]
    assert rows(kpis.athletes_per_sport(m)) == expected
    by_count = [("Swimming", 4), ("Diving", 3), ("Rowing", 3), ("Wrestling", 3), ("WRESTLING", 1)]
    assert rows(kpis.athletes_per_sport_by_count(m)) == by_count


def test_kpi2(m):
    expected = [
        ("Corland", 2012, 1),
        ("Arland", 2008, 2),
        ("Borvia", 2012, 3),
        ("Corland", 2008, 5),
        ("Borvia", 2008, 6),
        ("Arland", 2012, 7),
    ]
    assert rows(kpis.medals_per_country_year(m)) == expected


def test_kpi3(m):
    expected = [("Ana", 5), ("Bo", 4), ("Cy", 1), ("Di", 1), ("Eli", 1), ("Hal", 1), ("Fay", 0), ("Gil", 0), ("Ida", 0), ("Jo", 0)]
    assert rows(kpis.top_gold_athletes(m)) == expected
    pairs = [
        ("Bo", "Swimming", 4),
        ("Ana", "Swimming", 3),
        ("Ana", "Diving", 2),
        ("Cy", "Diving", 1),
        ("Di", "Swimming", 1),
        ("Eli", "Wrestling", 1),
        ("Hal", "Wrestling", 1),
        ("Fay", "WRESTLING", 0),
        ("Gil", "Wrestling", 0),
        ("Ida", "Diving", 0),
    ]
    assert rows(kpis.top_gold_athlete_sports(m)) == pairs


def test_kpi4(m):
    assert rows(kpis.young_gold_athletes(m)) == [(3,)]
    assert rows(kpis.young_gold_rows(m)) == [(5,)]
    assert rows(kpis.young_gold_athlete_ages(m)) == [(4,)]


def test_kpi5(m):
    per_year = [("Ana", 15, 2008, "Swimming", 2, 1), ("Cy", 15, 2008, "Diving", 1, 1), ("Eli", 17, 2012, "Wrestling", 1, 1)]
    assert rows(kpis.youngest_gold_per_year(m)) == per_year
    assert rows(kpis.youngest_gold_overall(m)) == [("Ana", 15, "Swimming", 2008)]
    per_year_sport = per_year + [
        ("Ana", 19, 2012, "Diving", 2, 1),
        ("Ana", 19, 2012, "Swimming", 1, 1),
        ("Hal", 26, 2008, "Wrestling", 1, 1),
    ]
    assert rows(kpis.youngest_gold_per_year_sport(m)) == per_year_sport


def test_kpi6(m):
    asc = [
        ("Arland", 2008, "Swimming", 1),
        ("Arland", 2012, "Diving", 1),
        ("Arland", 2012, "Wrestling", 1),
        ("Arland", 2012, "Swimming", 2),
        ("Borvia", 2008, "Swimming", 1),
        ("Borvia", 2008, "Rowing", 2),
        ("Borvia", 2012, "WRESTLING", 1),
        ("Borvia", 2012, "Wrestling", 1),
        ("Corland", 2008, "Diving", 1),
        ("Corland", 2008, "Wrestling", 1),
        ("Corland", 2012, "Diving", 1),
    ]
    assert rows(kpis.medalists_count_asc(m)) == asc
    desc = [
        ("Arland", 2008, "Swimming", 1),
        ("Arland", 2012, "Swimming", 2),
        ("Arland", 2012, "Diving", 1),
        ("Arland", 2012, "Wrestling", 1),
        ("Borvia", 2008, "Rowing", 2),
        ("Borvia", 2008, "Swimming", 1),
        ("Borvia", 2012, "WRESTLING", 1),
        ("Borvia", 2012, "Wrestling", 1),
        ("Corland", 2008, "Diving", 1),
        ("Corland", 2008, "Wrestling", 1),
        ("Corland", 2012, "Diving", 1),
    ]
    assert rows(kpis.medalists_count_desc(m)) == desc
    key_order = sorted(asc, key=lambda r: (r[0], r[1], r[2]))
    assert rows(kpis.medalists_key_order(m)) == key_order


def test_kpi7_and_kpi8(m):
    assert rows(kpis.medalists_per_sport(m)) == [("Diving", 3), ("Rowing", 2), ("Swimming", 4), ("WRESTLING", 1), ("Wrestling", 3)]
    assert rows(kpis.top_country_in_sport_year(m)) == [("Borvia", 3)]
    assert rows(kpis.top_country_in_sport_year(m, sport="Rowing", year=1999)) == []


def test_commented_out_operators(golden, m):
    split = cleaning.split_records(golden, keep=[])
    assert cleaning.drop_blank_rows(split).count() == 14
    assert cleaning.incomplete_rows(split).count() == 2
    assert cleaning.distinct_complete_tuples(split).count() == 13
    assert kpis.gold_winners_by_age(m).count() == 8
    assert kpis.athlete_name_counts(m).groupBy("sport").count().count() == 5


def test_sql_readings_match_dataframe_readings(spark, m):
    sql_report.register_view(m)
    results = sql_report.sql_kpis(spark)
    assert rows(results["athletes_per_sport_by_count"]) == rows(kpis.athletes_per_sport_by_count(m))
    assert rows(results["medals_per_country_year"]) == rows(kpis.medals_per_country_year(m))
    assert rows(results["top_gold_athletes"]) == rows(kpis.top_gold_athletes(m))
    assert rows(results["young_gold_rows"]) == rows(kpis.young_gold_rows(m))
    assert rows(results["youngest_gold_overall"]) == rows(kpis.youngest_gold_overall(m))
    assert rows(results["medalists_count_desc"]) == rows(kpis.medalists_count_desc(m))
    assert rows(results["medalists_per_sport"]) == rows(kpis.medalists_per_sport(m))
    assert rows(results["top_country_in_sport_year"]) == rows(kpis.top_country_in_sport_year(m))


def test_empty_input(spark):
    empty = cleaning.clean_records(lines_frame(spark, []), keep=[])
    assert rows(kpis.young_gold_athletes(empty)) == [(0,)]
    assert rows(kpis.young_gold_rows(empty)) == [(0,)]
    assert rows(kpis.young_gold_athlete_ages(empty)) == [(0,)]
    assert rows(insights.approx_young_gold_athletes(empty)) == [(0.0,)]
    assert rows(kpis.athletes_per_sport(empty)) == []
    assert rows(kpis.youngest_gold_per_year(empty)) == []
    assert rows(kpis.youngest_gold_overall(empty)) == []
    assert rows(kpis.top_country_in_sport_year(empty)) == []
