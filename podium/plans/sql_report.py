"""The KPIs as SQL over a named view of clean records.

Callers register the clean records as a view (``medals`` by default) and
run these statements with ``spark.sql(text, args=...)``; parameters such as
``:under``, ``:sport`` and ``:year`` are bound as literals, so Catalyst plans
them exactly like the DataFrame versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VIEW = "medals"

# KPI 1, largest first.
ATHLETES_PER_SPORT_BY_COUNT = """
SELECT sport, count(athlete) AS athlete_count
FROM medals
GROUP BY sport
ORDER BY athlete_count DESC, sport
"""

# KPI 2.
MEDALS_PER_COUNTRY_YEAR = """
SELECT country, year, sum(total) AS total_medals
FROM medals
GROUP BY country, year
ORDER BY total_medals, country, year
"""

# KPI 3.
TOP_GOLD_ATHLETES = """
SELECT athlete, sum(gold) AS total_gold
FROM medals
GROUP BY athlete
ORDER BY total_gold DESC, athlete
LIMIT 10
"""

# KPI 4, counting records.
YOUNG_GOLD_ROWS = """
SELECT count(athlete) AS athlete_count
FROM medals
WHERE age < :under AND gold >= 1
"""

# KPI 5, the single youngest gold winner.
YOUNGEST_GOLD_OVERALL = """
SELECT athlete, age, sport, year
FROM medals
WHERE gold >= 1
ORDER BY age, athlete, sport, year
LIMIT 1
"""

# KPI 6, largest counts first within a games.
MEDALISTS_COUNT_DESC = """
SELECT country, year, sport, count(athlete) AS athlete_count
FROM medals
WHERE total >= 1
GROUP BY country, year, sport
ORDER BY country, year, athlete_count DESC, sport
"""

# KPI 7.
MEDALISTS_PER_SPORT = """
SELECT sport, count(athlete) AS athlete_count
FROM medals
WHERE total >= 1
GROUP BY sport
ORDER BY sport
"""

# KPI 8.
TOP_COUNTRY_IN_SPORT_YEAR = """
SELECT country, sum(total) AS total_medals
FROM medals
WHERE lower(sport) = lower(:sport) AND year = :year
GROUP BY country
ORDER BY total_medals DESC, country
LIMIT 1
"""

SQL_KPIS = {
    "athletes_per_sport_by_count": ATHLETES_PER_SPORT_BY_COUNT,
    "medals_per_country_year": MEDALS_PER_COUNTRY_YEAR,
    "top_gold_athletes": TOP_GOLD_ATHLETES,
    "young_gold_rows": YOUNG_GOLD_ROWS,
    "youngest_gold_overall": YOUNGEST_GOLD_OVERALL,
    "medalists_count_desc": MEDALISTS_COUNT_DESC,
    "medalists_per_sport": MEDALISTS_PER_SPORT,
    "top_country_in_sport_year": TOP_COUNTRY_IN_SPORT_YEAR,
}

SUMMARY_VIEW = "games_summary"

# One pass over the records that answers KPIs 1, 2, 6, 7 and 8.
GAMES_SUMMARY = """
SELECT country, year, sport, count(athlete) AS records, count(athlete) FILTER (WHERE total >= 1) AS medal_rows, sum(total) AS total
FROM medals
GROUP BY country, year, sport
"""

# These KPIs over the view of that summary, with the same results.
SUMMARY_SQL_KPIS = {
    "athletes_per_sport_by_count": """
SELECT sport, sum(records) AS athlete_count
FROM games_summary
GROUP BY sport
ORDER BY athlete_count DESC, sport
""",
    "medals_per_country_year": MEDALS_PER_COUNTRY_YEAR.replace("FROM medals", "FROM games_summary"),
    "medalists_count_desc": """
SELECT country, year, sport, medal_rows AS athlete_count
FROM games_summary
WHERE medal_rows >= 1
ORDER BY country, year, athlete_count DESC, sport
""",
    "medalists_per_sport": """
SELECT sport, sum(medal_rows) AS athlete_count
FROM games_summary
WHERE medal_rows >= 1
GROUP BY sport
ORDER BY sport
""",
    "top_country_in_sport_year": TOP_COUNTRY_IN_SPORT_YEAR.replace("FROM medals", "FROM games_summary"),
}

DEFAULT_PARAMS = {"under": 20, "sport": "wrestling", "year": 2012}


def register_view(records: DataFrame, view: str = VIEW) -> str:
    """Expose records to SQL under ``view`` for this session."""
    records.createOrReplaceTempView(view)
    return view


def run_sql(spark: SparkSession, text: str, params: dict | None = None) -> DataFrame:
    """Run one statement, binding only the named parameters it uses."""
    params = {**DEFAULT_PARAMS, **(params or {})}
    used = {k: v for k, v in params.items() if f":{k}" in text}
    return spark.sql(text, args=used) if used else spark.sql(text)


def sql_kpis(spark: SparkSession, params: dict | None = None, summarized: bool = False) -> dict[str, DataFrame]:
    """Every KPI's SQL reading over the registered view, by name.

    ``summarized`` says that the rows of ``GAMES_SUMMARY`` are registered as
    ``games_summary``; KPIs that it answers then don't read the records again.
    """
    texts = SQL_KPIS | (SUMMARY_SQL_KPIS if summarized else {})
    return {name: run_sql(spark, text, params) for name, text in texts.items()}


def sql_over_view(spark: SparkSession, records: DataFrame, text: str, params: dict | None = None, view: str = VIEW) -> DataFrame:
    """Register ``records`` as ``view`` and run caller-supplied SQL over it."""
    register_view(records, view)
    return run_sql(spark, text, params)
