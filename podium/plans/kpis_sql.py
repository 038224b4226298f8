"""Reference SQL (DuckDB dialect) for the eight KPIs and their readings.

Each constant states what the matching KPI query returns, over the clean
records (``clean``) of the delivered lines or the typed pre-cleaned extract
(``pre``); see :mod:`podium.plans.lines_sql` for both prefixes. Sums are
cast to BIGINT and ranks to INTEGER to match Spark's result types.
"""

from podium.plans.lines_sql import CLEAN_RECORDS_CTE, PRECLEANED_CTE

ATHLETES_PER_SPORT = CLEAN_RECORDS_CTE + """
SELECT sport, count(*) AS athlete_count FROM clean GROUP BY sport ORDER BY sport
"""

ATHLETES_PER_SPORT_BY_COUNT = CLEAN_RECORDS_CTE + """
SELECT sport, count(*) AS athlete_count FROM clean GROUP BY sport ORDER BY athlete_count DESC, sport
"""

MEDALS_PER_COUNTRY_YEAR = CLEAN_RECORDS_CTE + """
SELECT country, year, CAST(sum(total) AS BIGINT) AS total_medals
FROM clean GROUP BY country, year ORDER BY total_medals, country, year
"""

TOP_GOLD_ATHLETES = CLEAN_RECORDS_CTE + """
SELECT athlete, CAST(sum(gold) AS BIGINT) AS total_gold
FROM clean GROUP BY athlete ORDER BY total_gold DESC, athlete LIMIT 10
"""

YOUNG_GOLD_ATHLETES = CLEAN_RECORDS_CTE + """
SELECT count(DISTINCT athlete) AS athlete_count FROM clean WHERE age < 20 AND gold >= 1
"""

YOUNG_GOLD_ROWS = CLEAN_RECORDS_CTE + """
SELECT count(*) AS athlete_count FROM clean WHERE age < 20 AND gold >= 1
"""

YOUNGEST_GOLD_PER_YEAR = CLEAN_RECORDS_CTE + """
SELECT athlete, age, year, sport, gold, CAST(rnk AS INTEGER) AS rank
FROM (SELECT athlete, age, year, sport, gold, rank() OVER (PARTITION BY year ORDER BY age) AS rnk
      FROM clean WHERE gold >= 1)
WHERE rnk = 1
ORDER BY age, year, athlete, sport, gold
"""

YOUNGEST_GOLD_PER_YEAR_SPORT = CLEAN_RECORDS_CTE + """
SELECT athlete, age, year, sport, gold, CAST(rnk AS INTEGER) AS rank
FROM (SELECT athlete, age, year, sport, gold, rank() OVER (PARTITION BY year, sport ORDER BY age) AS rnk
      FROM clean WHERE gold >= 1)
WHERE rnk = 1
ORDER BY age, year, athlete, sport, gold
"""

YOUNGEST_GOLD_OVERALL = CLEAN_RECORDS_CTE + """
SELECT DISTINCT athlete, age, sport, year FROM clean WHERE gold >= 1
ORDER BY age, athlete, sport, year LIMIT 1
"""

MEDALISTS_COUNT_ASC = CLEAN_RECORDS_CTE + """
SELECT country, year, sport, count(*) AS athlete_count
FROM clean WHERE total >= 1 GROUP BY country, year, sport
ORDER BY country, year, athlete_count, sport
"""

MEDALISTS_COUNT_DESC = CLEAN_RECORDS_CTE + """
SELECT country, year, sport, count(*) AS athlete_count
FROM clean WHERE total >= 1 GROUP BY country, year, sport
ORDER BY country, year, athlete_count DESC, sport
"""

MEDALISTS_PER_SPORT = CLEAN_RECORDS_CTE + """
SELECT sport, count(*) AS athlete_count FROM clean WHERE total >= 1 GROUP BY sport ORDER BY sport
"""

TOP_COUNTRY_IN_SPORT_YEAR = CLEAN_RECORDS_CTE + """
SELECT country, CAST(sum(total) AS BIGINT) AS total_medals
FROM clean WHERE lower(sport) = 'wrestling' AND year = 2012
GROUP BY country ORDER BY total_medals DESC, country LIMIT 1
"""

GOLD_WINNERS_BY_AGE = CLEAN_RECORDS_CTE + """
SELECT sport, age, year, athlete, CAST(sum(gold) AS BIGINT) AS total_gold
FROM clean WHERE gold >= 1 GROUP BY sport, age, year, athlete
ORDER BY age, sport, year, athlete
"""

ATHLETE_NAME_COUNTS = CLEAN_RECORDS_CTE + """
SELECT sport, athlete, count(*) AS records FROM clean GROUP BY sport, athlete ORDER BY sport, athlete
"""

ATHLETES_PER_SPORT_PRECLEANED = PRECLEANED_CTE + """
SELECT sport, count(*) AS athlete_count FROM pre GROUP BY sport ORDER BY sport
"""

MEDALS_PER_COUNTRY_YEAR_PRECLEANED = PRECLEANED_CTE + """
SELECT country, year, CAST(sum(total) AS BIGINT) AS total_medals
FROM pre GROUP BY country, year ORDER BY total_medals, country, year
"""

TOP_GOLD_ATHLETE_SPORTS = PRECLEANED_CTE + """
SELECT athlete, sport, CAST(sum(gold) AS BIGINT) AS total_gold
FROM pre GROUP BY athlete, sport ORDER BY total_gold DESC, athlete, sport LIMIT 10
"""

YOUNG_GOLD_ATHLETE_AGES = PRECLEANED_CTE + """
SELECT count(*) AS athlete_count
FROM (SELECT DISTINCT athlete, age FROM pre WHERE age < 20 AND gold >= 1)
"""

MEDALISTS_KEY_ORDER = PRECLEANED_CTE + """
SELECT country, year, sport, count(*) AS athlete_count
FROM pre WHERE total >= 1 GROUP BY country, year, sport ORDER BY country, year, sport
"""

MEDALISTS_PER_SPORT_PRECLEANED = PRECLEANED_CTE + """
SELECT sport, count(*) AS athlete_count FROM pre WHERE total >= 1 GROUP BY sport ORDER BY sport
"""

TOP_COUNTRY_IN_SPORT_YEAR_PRECLEANED = PRECLEANED_CTE + """
SELECT country, CAST(sum(total) AS BIGINT) AS total_medals
FROM pre WHERE lower(sport) = 'wrestling' AND year = 2012
GROUP BY country ORDER BY total_medals DESC, country LIMIT 1
"""
