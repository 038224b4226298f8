"""Every query with reference SQL returns the same rows on Spark and on DuckDB.

Run on the smallest scale and on the odd tables (nulls, repeats, repeated
keys). Queries whose stated order is total are compared in order.
"""

from __future__ import annotations

import os

import pytest

from podium import queries as q
from podium.plans import archive_sql, insights_sql, kpis_sql, lines_sql
from tests.helpers import assert_same, duck_rows, spark_rows

# (query, reference SQL, compare in order)
CASES = [
    (q.athletes_per_sport, kpis_sql.ATHLETES_PER_SPORT, True),
    (q.athletes_per_sport_by_count, kpis_sql.ATHLETES_PER_SPORT_BY_COUNT, True),
    (q.medals_per_country_year, kpis_sql.MEDALS_PER_COUNTRY_YEAR, True),
    (q.top_gold_athletes, kpis_sql.TOP_GOLD_ATHLETES, True),
    (q.young_gold_athletes, kpis_sql.YOUNG_GOLD_ATHLETES, True),
    (q.young_gold_rows, kpis_sql.YOUNG_GOLD_ROWS, True),
    (q.youngest_gold_per_year, kpis_sql.YOUNGEST_GOLD_PER_YEAR, False),
    (q.youngest_gold_per_year_sport, kpis_sql.YOUNGEST_GOLD_PER_YEAR_SPORT, False),
    (q.youngest_gold_overall, kpis_sql.YOUNGEST_GOLD_OVERALL, True),
    (q.medalists_count_asc, kpis_sql.MEDALISTS_COUNT_ASC, True),
    (q.medalists_count_desc, kpis_sql.MEDALISTS_COUNT_DESC, True),
    (q.medalists_per_sport, kpis_sql.MEDALISTS_PER_SPORT, True),
    (q.top_country_in_sport_year, kpis_sql.TOP_COUNTRY_IN_SPORT_YEAR, True),
    (q.gold_winners_by_age, kpis_sql.GOLD_WINNERS_BY_AGE, True),
    (q.athlete_name_counts, kpis_sql.ATHLETE_NAME_COUNTS, True),
    (q.athletes_per_sport_precleaned, kpis_sql.ATHLETES_PER_SPORT_PRECLEANED, True),
    (q.medals_per_country_year_precleaned, kpis_sql.MEDALS_PER_COUNTRY_YEAR_PRECLEANED, True),
    (q.top_gold_athlete_sports, kpis_sql.TOP_GOLD_ATHLETE_SPORTS, True),
    (q.young_gold_athlete_ages, kpis_sql.YOUNG_GOLD_ATHLETE_AGES, True),
    (q.medalists_key_order, kpis_sql.MEDALISTS_KEY_ORDER, True),
    (q.medalists_per_sport_precleaned, kpis_sql.MEDALISTS_PER_SPORT_PRECLEANED, True),
    (q.top_country_in_sport_year_precleaned, kpis_sql.TOP_COUNTRY_IN_SPORT_YEAR_PRECLEANED, True),
    (q.load_precleaned, lines_sql.LOAD_PRECLEANED, False),
    (q.ingest_records, lines_sql.INGEST_RECORDS, False),
    (q.drop_blank_rows, lines_sql.DROP_BLANK_ROWS, False),
    (q.incomplete_rows, lines_sql.INCOMPLETE_ROWS, False),
    (q.cast_integers, lines_sql.CLEAN_RECORDS, False),
    (q.clean_by_except, lines_sql.CLEAN_BY_EXCEPT, False),
    (q.validate_medal_lines, lines_sql.VALIDATE_MEDAL_LINES, False),
    (q.row_count_audit, lines_sql.ROW_COUNT_AUDIT, True),
    (q.audit_by_file, lines_sql.AUDIT_BY_FILE, False),
    (q.duplicate_lines, lines_sql.DUPLICATE_LINES, False),
    (q.quarantine_by_reason, lines_sql.QUARANTINE_BY_REASON, True),
    (q.preview_rows, lines_sql.PREVIEW_ROWS, True),
    (q.total_mismatch_rows, lines_sql.TOTAL_MISMATCH_ROWS, False),
    (q.top_country_per_sport_year, insights_sql.TOP_COUNTRY_PER_SPORT_YEAR, False),
    (q.medal_table_by_country, insights_sql.MEDAL_TABLE_BY_COUNTRY, True),
    (q.athlete_career_summary, insights_sql.ATHLETE_CAREER_SUMMARY, False),
    (q.multi_sport_gold_athletes, insights_sql.MULTI_SPORT_GOLD_ATHLETES, False),
    (q.age_extremes_per_sport, insights_sql.AGE_EXTREMES_PER_SPORT, False),
    (q.medals_by_age, insights_sql.MEDALS_BY_AGE, False),
    (q.sport_participation_by_year, insights_sql.SPORT_PARTICIPATION_BY_YEAR, False),
    (q.country_medal_change, insights_sql.COUNTRY_MEDAL_CHANGE, False),
    (q.running_medal_totals_by_country, insights_sql.RUNNING_MEDAL_TOTALS_BY_COUNTRY, False),
    (q.top_athletes_per_country, insights_sql.TOP_ATHLETES_PER_COUNTRY, False),
    (q.gold_share_by_country_year, insights_sql.GOLD_SHARE_BY_COUNTRY_YEAR, False),
    (q.sport_name_variants, insights_sql.SPORT_NAME_VARIANTS, False),
    (q.drop_null_rows, archive_sql.DROP_NULL_ROWS, False),
    (q.records_medals_per_country_year, archive_sql.RECORDS_MEDALS_PER_COUNTRY_YEAR, True),
    (q.records_top_gold_athletes, archive_sql.RECORDS_TOP_GOLD_ATHLETES, True),
    (q.records_young_gold_athletes, archive_sql.RECORDS_YOUNG_GOLD_ATHLETES, True),
    (q.records_youngest_gold_per_year, archive_sql.RECORDS_YOUNGEST_GOLD_PER_YEAR, False),
    (q.repeated_records, archive_sql.REPEATED_RECORDS, False),
    (q.archive_reconciliation, archive_sql.ARCHIVE_RECONCILIATION, False),
    (q.apply_medal_corrections, archive_sql.APPLY_MEDAL_CORRECTIONS, False),
    (q.corrected_medals_per_country_year, archive_sql.CORRECTED_MEDALS_PER_COUNTRY_YEAR, True),
    (q.ingest_medal_lines, lines_sql.CLEAN_RECORDS, False),
    (q.medal_report_dataframe, lines_sql.CLEAN_RECORDS_WITHOUT_LINE, False),
    (q.medal_report_sql, lines_sql.CLEAN_RECORDS_WITHOUT_LINE, False),
    (q.medal_report_precleaned, lines_sql.LOAD_PRECLEANED, False),
    (q.medal_summary_cube, insights_sql.MEDAL_SUMMARY_CUBE, False),
    (q.resolve_athletes, insights_sql.RESOLVE_ATHLETES, False),
    (q.apply_monthly_corrections, archive_sql.APPLY_MONTHLY_CORRECTIONS, False),
    (q.medal_record_history, archive_sql.MEDAL_RECORD_HISTORY, False),
    (q.load_lines_into_archive, archive_sql.LOAD_LINES_INTO_ARCHIVE, False),
    (q.build_precleaned_extract, lines_sql.PRECLEANED_EXTRACT, False),
    (q.sql_over_view, kpis_sql.MEDALS_PER_COUNTRY_YEAR, True),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, query, sql, ordered):
    tables = os.path.join(data_root, folder)
    assert_same(spark_rows(query(spark, tables)), duck_rows(tables, sql), ordered=ordered)
