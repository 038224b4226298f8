"""Named queries over a folder of medal tables.

Each function takes a session and the folder holding the Parquet tables
(``medal_lines``, ``precleaned_lines``, ``medal_records``,
``medal_corrections``) and returns the query's DataFrame. They read whole
tables; any limit in a result is the query's own (a top-k or a preview).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.operators import cleaning
from podium.plans import archive, buckets, insights, kpis, lines, reports, sql_report
from podium.plans.precleaned import extract_lines
from podium.plans.precleaned import load_precleaned as _type_precleaned
from podium.session import work_dir
from podium.sources.tables import read_table
from podium.sources.text import scan_lines


# Columns of all KPI tables of a report, read back as one.
REPORT_COLUMNS = (
    "output", "athlete", "age", "country", "year", "sport", "gold", "rank", "athlete_count", "total_medals", "total_gold",
)


def medal_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw delivered lines table."""
    return read_table(spark, tables_dir, "medal_lines")


def records_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed medal archive table."""
    return read_table(spark, tables_dir, "medal_records")


def corrections_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correction feed table."""
    return read_table(spark, tables_dir, "medal_corrections")


def clean(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    """The clean records of the delivered lines; by default without line identity."""
    lines = medal_lines(spark, tables_dir)
    return cleaning.clean_records(lines, keep=[] if keep is None else keep)


def precleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pre-cleaned extract typed directly; a malformed line fails the job."""
    return _type_precleaned(read_table(spark, tables_dir, "precleaned_lines"))


# KPIs over the clean records of the delivered lines.


def athletes_per_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 1: records per exact sport text, ordered by sport."""
    return kpis.athletes_per_sport(clean(spark, tables_dir))


def athletes_per_sport_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 1, SQL reading: records per sport, largest first."""
    return kpis.athletes_per_sport_by_count(clean(spark, tables_dir))


def medals_per_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 2: summed recorded totals per (country, year), smallest first."""
    return kpis.medals_per_country_year(clean(spark, tables_dir))


def top_gold_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 3: the ten athlete names with the most golds."""
    return kpis.top_gold_athletes(clean(spark, tables_dir))


def young_gold_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 4: distinct athletes with a gold below age 20 (one row)."""
    return kpis.young_gold_athletes(clean(spark, tables_dir))


def young_gold_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 4, SQL reading: records of gold winners below age 20 (one row)."""
    return kpis.young_gold_rows(clean(spark, tables_dir))


def youngest_gold_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 5: the youngest gold winners of each games, ties kept."""
    return kpis.youngest_gold_per_year(clean(spark, tables_dir))


def youngest_gold_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 5, SQL reading: the single youngest gold winner."""
    return kpis.youngest_gold_overall(clean(spark, tables_dir))


def youngest_gold_per_year_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 5 as titled: the youngest gold winners per sport and games, ties kept."""
    return kpis.youngest_gold_per_year_sport(clean(spark, tables_dir))


def medalists_count_asc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 6: medal-winning records per (country, year, sport), smallest counts first."""
    return kpis.medalists_count_asc(clean(spark, tables_dir))


def medalists_count_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 6, SQL reading: the same counts, largest first within a games."""
    return kpis.medalists_count_desc(clean(spark, tables_dir))


def medalists_per_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 7: medal-winning records per sport over all games."""
    return kpis.medalists_per_sport(clean(spark, tables_dir))


def top_country_in_sport_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 8: the country with the most medals in wrestling at the 2012 games."""
    return kpis.top_country_in_sport_year(clean(spark, tables_dir))


def gold_winners_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold totals per (sport, age, year, athlete) of gold winners."""
    return kpis.gold_winners_by_age(clean(spark, tables_dir))


def athlete_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sport's athlete names with their number of records, in sport and name order."""
    return kpis.athlete_name_counts(clean(spark, tables_dir))


# KPIs over the typed pre-cleaned extract (true counts).


def athletes_per_sport_precleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 1 over the pre-cleaned extract, true counts."""
    return kpis.athletes_per_sport(precleaned(spark, tables_dir))


def medals_per_country_year_precleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 2 over the pre-cleaned extract."""
    return kpis.medals_per_country_year(precleaned(spark, tables_dir))


def top_gold_athlete_sports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 3 over the pre-cleaned extract: the ten (athlete, sport) pairs with the most golds."""
    return kpis.top_gold_athlete_sports(precleaned(spark, tables_dir))


def young_gold_athlete_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 4 over the pre-cleaned extract: distinct (athlete, age) pairs of young gold winners."""
    return kpis.young_gold_athlete_ages(precleaned(spark, tables_dir))


def medalists_key_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 6 over the pre-cleaned extract, in key order, true counts."""
    return kpis.medalists_key_order(precleaned(spark, tables_dir))


def medalists_per_sport_precleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 7 over the pre-cleaned extract."""
    return kpis.medalists_per_sport(precleaned(spark, tables_dir))


def top_country_in_sport_year_precleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 8 over the pre-cleaned extract."""
    return kpis.top_country_in_sport_year(precleaned(spark, tables_dir))


def load_precleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pre-cleaned extract typed directly; a malformed line fails the job."""
    return precleaned(spark, tables_dir)


# Ingest and cleaning of the delivered lines.


def ingest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered line split into its ten trimmed text fields, no filtering."""
    return cleaning.split_records(medal_lines(spark, tables_dir), keep=["file_name", "line_no"])


def drop_blank_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split lines whose ten fields are all present and non-empty."""
    return cleaning.drop_blank_rows(ingest_records(spark, tables_dir))


def incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split lines with a missing or empty field."""
    return cleaning.incomplete_rows(ingest_records(spark, tables_dir))


def cast_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank split lines with their six numbers typed; lines whose numbers do not parse are left out."""
    return cleaning.cast_integers(drop_blank_rows(spark, tables_dir))


def clean_by_except(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct complete ten-field tuples (clean by set difference)."""
    split = cleaning.split_records(medal_lines(spark, tables_dir), keep=[])
    return cleaning.distinct_complete_tuples(split)


# Audits and checks of the delivered lines.


def row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, non-blank lines and clean records (one row)."""
    return lines.row_count_audit(medal_lines(spark, tables_dir))


def audit_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, clean records, rejected lines and a header flag."""
    return lines.audit_by_file(medal_lines(spark, tables_dir))


def validate_medal_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that yields no clean record, with the first reason it fails."""
    return lines.validate_medal_lines(medal_lines(spark, tables_dir))


def quarantine_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines counted per delivered file and reason."""
    return lines.quarantine_by_reason(medal_lines(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact line values delivered more than once."""
    return lines.duplicate_lines(medal_lines(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty clean records in delivery order."""
    return lines.preview_rows(clean(spark, tables_dir, keep=["file_name", "line_no"]))


def total_mismatch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records whose recorded total differs from gold + silver + bronze."""
    return lines.total_mismatch_rows(clean(spark, tables_dir, keep=["file_name", "line_no"]))


# Further questions over the clean records.


def approx_distinct_athletes_per_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct athletes per sport."""
    return insights.approx_distinct_athletes_per_sport(clean(spark, tables_dir))


def approx_distinct_athletes_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct athletes per country."""
    return insights.approx_distinct_athletes_per_country(clean(spark, tables_dir))


def approx_young_gold_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct athletes with a gold below age 20 (one row)."""
    return insights.approx_young_gold_athletes(clean(spark, tables_dir))


def approx_median_age_by_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate lower median age of gold-winning records per sport."""
    return insights.approx_median_age_by_sport(clean(spark, tables_dir))


def top_country_per_sport_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top country by medals for every (lower-cased sport, year)."""
    return insights.top_country_per_sport_year(clean(spark, tables_dir))


def medal_table_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time medal table per country, placed by gold, silver, bronze."""
    return insights.medal_table_by_country(clean(spark, tables_dir))


def athlete_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per athlete name: span of games, sports, records, golds and medals."""
    return insights.athlete_career_summary(clean(spark, tables_dir))


def multi_sport_gold_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes with golds in two or more sports."""
    return insights.multi_sport_gold_athletes(clean(spark, tables_dir))


def age_extremes_per_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Youngest and oldest medal-winning age per sport."""
    return insights.age_extremes_per_sport(clean(spark, tables_dir))


def medals_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, gold-winning and medal-winning records at each age."""
    return insights.medals_by_age(clean(spark, tables_dir))


def country_medal_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's medal total against its previous games."""
    return insights.country_medal_change(clean(spark, tables_dir))


def running_medal_totals_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's cumulative medal total through each games."""
    return insights.running_medal_totals_by_country(clean(spark, tables_dir))


def sport_participation_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and medal-winning records per (sport, year)."""
    return insights.sport_participation_by_year(clean(spark, tables_dir))


def top_athletes_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three athletes with the most golds for each country."""
    return insights.top_athletes_per_country(clean(spark, tables_dir))


def gold_share_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's share of the golds of each games."""
    return insights.gold_share_by_country_year(clean(spark, tables_dir))


def sport_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sports delivered under spellings that differ only in case."""
    return insights.sport_name_variants(clean(spark, tables_dir))


def medal_summary_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, athletes and medals per country, games and sport, with all subtotals."""
    return insights.medal_summary_cube(clean(spark, tables_dir))


def resolve_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind every clean record, told apart by birth year."""
    return insights.resolve_athletes(clean(spark, tables_dir, keep=["file_name", "line_no"]))


# The typed archive and its corrections.


def drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive records with no null in any column."""
    return cleaning.drop_null_rows(records_table(spark, tables_dir))


def records_medals_per_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 2 over the typed archive; null keys form their own groups."""
    return archive.records_medals_per_country_year(records_table(spark, tables_dir))


def records_top_gold_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 3 over the typed archive."""
    return archive.records_top_gold_athletes(records_table(spark, tables_dir))


def records_young_gold_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 4 over the typed archive (one row)."""
    return archive.records_young_gold_athletes(records_table(spark, tables_dir))


def records_youngest_gold_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 5 over the typed archive, ties kept."""
    return archive.records_youngest_gold_per_year(records_table(spark, tables_dir))


def repeated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive records repeating an (athlete, year, sport) under different ids."""
    return archive.repeated_records(records_table(spark, tables_dir))


def apply_medal_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corrected archive as the first version of a new archive folder and return it.

    Corrections naming unknown records are reported beside it.
    """
    base = work_dir(spark, "medal-archive")
    records, corrections = records_table(spark, tables_dir), corrections_table(spark, tables_dir)
    archive.orphan_corrections(records, corrections).write.parquet(f"{base}/orphans")
    corrected = archive.apply_medal_corrections(records, corrections)
    return spark.read.parquet(archive.write_archive_version(spark, corrected, f"{base}/archive"))


def apply_monthly_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring a new archive in buckets up to date month by month; returns the records that each month's feed changed."""
    base = work_dir(spark, "bucketed-archive")
    return buckets.monthly_changes(spark, records_table(spark, tables_dir), corrections_table(spark, tables_dir), base)


def medal_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that each archive record has had under the correction feed."""
    return archive.medal_record_history(records_table(spark, tables_dir), corrections_table(spark, tables_dir))


def load_lines_into_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive with the delivered records it lacks as a new archive; returns those records."""
    base = work_dir(spark, "medal-archive")
    delivered = clean(spark, tables_dir, keep=["file_name", "line_no", "received_at"])
    added = archive.load_new_records(spark, records_table(spark, tables_dir), delivered, f"{base}/archive", f"{base}/added")
    return added.drop("record_id", "loaded_at")


def archive_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered clean records against the archive per (athlete, year, sport)."""
    return archive.archive_reconciliation(records_table(spark, tables_dir), clean(spark, tables_dir))


def corrected_medals_per_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 2 over the archive with the correction feed applied."""
    return archive.corrected_medals_per_country_year(records_table(spark, tables_dir), corrections_table(spark, tables_dir))


# Report programs and the SQL surface.


def ingest_medal_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest job into a fresh folder and return the written clean records."""
    paths = reports.ingest_medal_lines(spark, medal_lines(spark, tables_dir), work_dir(spark, "medal-ingest"))
    return reports.read_clean_records(spark, paths["checked"])


def medal_report_dataframe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the DataFrame report program; returns its clean records."""
    records, _ = reports.medal_report_dataframe(spark, medal_lines(spark, tables_dir), work_dir(spark, "medal-report-df"))
    return records


def medal_report_dataframe_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the DataFrame report program; returns the rows of all KPI tables that it wrote."""
    _, outputs = reports.medal_report_dataframe(spark, medal_lines(spark, tables_dir), work_dir(spark, "medal-report-df"))
    return reports.read_answers(spark, outputs).select(*REPORT_COLUMNS)


def build_precleaned_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean records as a text extract and run the pre-cleaned report on it; returns its lines."""
    base = work_dir(spark, "precleaned-extract")
    extract_lines(clean(spark, tables_dir)).write.text(f"{base}/extract")
    written = scan_lines(spark, f"{base}/extract")
    reports.medal_report_precleaned(spark, written, f"{base}/report")
    return written


def medal_report_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the SQL report program; returns the records behind its view."""
    records, _ = reports.medal_report_sql(spark, medal_lines(spark, tables_dir), work_dir(spark, "medal-report-sql"))
    return records


def medal_report_precleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the pre-cleaned report program; returns the typed extract."""
    lines_df = read_table(spark, tables_dir, "precleaned_lines")
    records, _ = reports.medal_report_precleaned(spark, lines_df, work_dir(spark, "medal-report-precleaned"))
    return records


def sql_over_view(spark: SparkSession, tables_dir: str, text: str = sql_report.MEDALS_PER_COUNTRY_YEAR) -> DataFrame:
    """Register the clean records as view ``medals`` and run ``text`` over it (KPI 2 by default)."""
    return sql_report.sql_over_view(spark, clean(spark, tables_dir), text)
