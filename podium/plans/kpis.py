"""The eight medal KPIs and their readings, over typed medal records.

Every function takes a DataFrame with at least the columns it names (the
clean records, the typed pre-cleaned extract, or any frame of that shape) and
returns a DataFrame; nothing is collected. Counts are of records, not of
distinct people, unless a name says otherwise. Text compares exactly
(case, inner spaces and Unicode form matter) except where a sport is matched
case-insensitively. Sorts beyond the stated order are tie-breakers that make
results deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.fields import lower_equals
from podium.operators.grouping import first_per_group_with_ties, top_k


def row_count() -> F.Column:
    """Number of rows in a group."""
    return F.count(F.lit(1))


def _medal_winners(m: DataFrame) -> DataFrame:
    return m.where(F.col("total") >= 1)


def _gold_winners(m: DataFrame) -> DataFrame:
    return m.where(F.col("gold") >= 1)


def _young_gold_winners(m: DataFrame, under: int) -> DataFrame:
    return m.where((F.col("age") < under) & (F.col("gold") >= 1))


# KPI 1: athlete rows per sport.


def athletes_per_sport(m: DataFrame) -> DataFrame:
    """Number of records per exact sport text, ordered by sport."""
    return m.groupBy("sport").agg(row_count().alias("athlete_count")).orderBy("sport")


def athletes_per_sport_by_count(m: DataFrame) -> DataFrame:
    """Records per sport, largest first, ties by sport."""
    counts = m.groupBy("sport").agg(row_count().alias("athlete_count"))
    return counts.orderBy(F.desc("athlete_count"), "sport")


# KPI 2: medals per country and games.


def country_year_totals(m: DataFrame) -> DataFrame:
    """Sum of the recorded ``total`` per (country, year), in no order."""
    return m.groupBy("country", "year").agg(F.sum("total").alias("total_medals"))


def medals_per_country_year(m: DataFrame) -> DataFrame:
    """Sum of the recorded ``total`` per (country, year), smallest first."""
    return country_year_totals(m).orderBy("total_medals", "country", "year")


# KPI 3: top gold winners.


def top_gold_athletes(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` athlete names with the most golds over all games and sports."""
    sums = m.groupBy("athlete").agg(F.sum("gold").alias("total_gold"))
    return top_k(sums, [F.desc("total_gold"), F.asc("athlete")], k)


def top_gold_athlete_sports(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (athlete, sport) pairs with the most golds; a multi-sport athlete ranks per sport."""
    sums = m.groupBy("athlete", "sport").agg(F.sum("gold").alias("total_gold"))
    return top_k(sums, [F.desc("total_gold"), F.asc("athlete"), F.asc("sport")], k)


# KPI 4: young gold winners.


def young_gold_athletes(m: DataFrame, under: int = 20) -> DataFrame:
    """Distinct athlete names with a gold at an age below ``under``; one row, 0 when none."""
    return _young_gold_winners(m, under).agg(F.count_distinct("athlete").alias("athlete_count"))


def young_gold_rows(m: DataFrame, under: int = 20) -> DataFrame:
    """Records of gold winners below ``under``; one row, 0 when none."""
    return _young_gold_winners(m, under).agg(row_count().alias("athlete_count"))


def young_gold_athlete_ages(m: DataFrame, under: int = 20) -> DataFrame:
    """Distinct (athlete, age) pairs of gold winners below ``under``; one row, 0 when none."""
    return _young_gold_winners(m, under).agg(F.count_distinct("athlete", "age").alias("athlete_count"))


# KPI 5: youngest gold winners.

YOUNGEST_COLUMNS = ("athlete", "age", "year", "sport", "gold")
YOUNGEST_ORDER = ("age", "year", "athlete", "sport", "gold")


def youngest_gold_per_group(m: DataFrame, keys: list[str]) -> DataFrame:
    """Every gold record whose age is the smallest among the gold records of its group."""
    gold = _gold_winners(m).select(*YOUNGEST_COLUMNS)
    youngest = first_per_group_with_ties(gold, keys, "age")
    return youngest.select(*YOUNGEST_COLUMNS, F.lit(1).alias("rank")).orderBy(*YOUNGEST_ORDER)


def youngest_gold_per_year(m: DataFrame) -> DataFrame:
    """The youngest gold winners at each games; ties and repeated lines all kept, rank 1."""
    return youngest_gold_per_group(m, ["year"])


def youngest_gold_per_year_sport(m: DataFrame) -> DataFrame:
    """The youngest gold winners in each exact sport at each games; ties kept, rank 1."""
    return youngest_gold_per_group(m, ["year", "sport"])


def youngest_gold_overall(m: DataFrame) -> DataFrame:
    """The single youngest gold winner: smallest age, then athlete, sport and year.

    Taking distinct tuples first would not change the smallest one, so the
    plan is a plain ordered take of one row with no shuffle of the records.
    """
    gold = _gold_winners(m).select("athlete", "age", "sport", "year")
    return top_k(gold, ["age", "athlete", "sport", "year"], 1)


def gold_winners_by_age(m: DataFrame) -> DataFrame:
    """Gold totals per (sport, age, year, athlete) of gold winners, ordered by age, sport, year, athlete."""
    sums = _gold_winners(m).groupBy("sport", "age", "year", "athlete").agg(F.sum("gold").alias("total_gold"))
    return sums.orderBy("age", "sport", "year", "athlete")


# KPI 6: medal-winning rows per country, games and sport.


def _medalists_per_country_year_sport(m: DataFrame) -> DataFrame:
    return _medal_winners(m).groupBy("country", "year", "sport").agg(row_count().alias("athlete_count"))


def medalists_count_asc(m: DataFrame) -> DataFrame:
    """Medal-winning records per (country, year, sport); smallest counts first within a games."""
    return _medalists_per_country_year_sport(m).orderBy("country", "year", "athlete_count", "sport")


def medalists_count_desc(m: DataFrame) -> DataFrame:
    """Medal-winning records per (country, year, sport); largest counts first within a games."""
    counts = _medalists_per_country_year_sport(m)
    return counts.orderBy("country", "year", F.desc("athlete_count"), "sport")


def medalists_key_order(m: DataFrame) -> DataFrame:
    """Medal-winning records per (country, year, sport), in key order."""
    return _medalists_per_country_year_sport(m).orderBy("country", "year", "sport")


# KPI 7: medal-winning rows per sport.


def medalists_per_sport(m: DataFrame) -> DataFrame:
    """Medal-winning records per exact sport over all games, ordered by sport."""
    return _medal_winners(m).groupBy("sport").agg(row_count().alias("athlete_count")).orderBy("sport")


# KPI 8: top country in one sport at one games.


def top_country_in_sport_year(m: DataFrame, sport: str = "wrestling", year: int = 2012) -> DataFrame:
    """The country with the largest summed ``total`` in ``sport`` (any case) at ``year``.

    Ties go to the smallest country; no row when nothing matches.
    """
    picked = m.where(lower_equals(F.col("sport"), sport) & (F.col("year") == year))
    sums = picked.groupBy("country").agg(F.sum("total").alias("total_medals"))
    return top_k(sums, [F.desc("total_medals"), F.asc("country")], 1)


# One summary that answers KPIs 1, 2, 6, 7 and 8.


def games_summary(m: DataFrame) -> DataFrame:
    """Records, medal-winning records and medals per (country, year, sport)."""
    return m.groupBy("country", "year", "sport").agg(
        row_count().alias("records"), F.count_if(F.col("total") >= 1).alias("medal_rows"), F.sum("total").alias("total"))


def kpis_of_summary(summary: DataFrame) -> dict[str, DataFrame]:
    """The KPIs that :func:`games_summary` holds, equal to their readings of the records."""
    won = summary.where(F.col("medal_rows") > 0)
    per_sport = lambda rows, count: rows.groupBy("sport").agg(F.sum(count).alias("athlete_count")).orderBy("sport")
    medalists = won.select("country", "year", "sport", F.col("medal_rows").alias("athlete_count"))
    return {
        "athletes_per_sport": per_sport(summary, "records"),
        "medals_per_country_year": medals_per_country_year(summary),
        "medalists_count_asc": medalists.orderBy("country", "year", "athlete_count", "sport"),
        "medalists_per_sport": per_sport(won, "medal_rows"),
        "top_country_in_sport_year": top_country_in_sport_year(summary),
    }


# Names gathered per sport, kept distributed.


def athlete_name_counts(m: DataFrame) -> DataFrame:
    """Every athlete name of each sport with how many records carry it.

    This is the per-sport list of names in run-length form: sorted by sport
    and name, with ``records`` the multiplicity, so the list for a sport can
    be read in order without gathering it into a single row. Summing
    ``records`` over a sport gives its ``athletes_per_sport`` count.
    """
    counts = m.groupBy("sport", "athlete").agg(row_count().alias("records"))
    return counts.orderBy("sport", "athlete")
