"""Reference SQL (DuckDB dialect) for the further questions over clean records.

The approximate queries have no entry here: their results are estimates,
checked in the tests against exact counts within their error band.
"""

from podium.plans.lines_sql import CLEAN_RECORDS_CTE

TOP_COUNTRY_PER_SPORT_YEAR = CLEAN_RECORDS_CTE + """
SELECT sport, year, country, total_medals
FROM (SELECT sport, year, country, total_medals,
             row_number() OVER (PARTITION BY sport, year ORDER BY total_medals DESC, country) AS rn
      FROM (SELECT lower(sport) AS sport, year, country, CAST(sum(total) AS BIGINT) AS total_medals
            FROM clean GROUP BY lower(sport), year, country))
WHERE rn = 1
"""

MEDAL_TABLE_BY_COUNTRY = CLEAN_RECORDS_CTE + """
SELECT country, gold, silver, bronze, total,
       CAST(rank() OVER (ORDER BY gold DESC, silver DESC, bronze DESC) AS INTEGER) AS place
FROM (SELECT country, CAST(sum(gold) AS BIGINT) AS gold, CAST(sum(silver) AS BIGINT) AS silver,
             CAST(sum(bronze) AS BIGINT) AS bronze, CAST(sum(total) AS BIGINT) AS total
      FROM clean GROUP BY country)
ORDER BY place, country
"""

ATHLETE_CAREER_SUMMARY = CLEAN_RECORDS_CTE + """
SELECT athlete, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year) AS games, count(DISTINCT sport) AS sports, count(*) AS records,
       CAST(sum(gold) AS BIGINT) AS gold, CAST(sum(total) AS BIGINT) AS total
FROM clean GROUP BY athlete
"""

MULTI_SPORT_GOLD_ATHLETES = CLEAN_RECORDS_CTE + """
SELECT athlete, list_sort(list(DISTINCT lower(sport))) AS sports, CAST(sum(gold) AS BIGINT) AS gold
FROM clean WHERE gold >= 1
GROUP BY athlete
HAVING count(DISTINCT lower(sport)) >= 2
"""

AGE_EXTREMES_PER_SPORT = CLEAN_RECORDS_CTE + """
SELECT sport, min(age) AS min_age, max(age) AS max_age, count(*) AS medal_rows
FROM clean WHERE total >= 1 GROUP BY sport
"""

MEDALS_BY_AGE = CLEAN_RECORDS_CTE + """
SELECT age, count(*) AS records,
       count(*) FILTER (WHERE gold >= 1) AS gold_rows,
       count(*) FILTER (WHERE total >= 1) AS medal_rows
FROM clean GROUP BY age
"""

SPORT_PARTICIPATION_BY_YEAR = CLEAN_RECORDS_CTE + """
SELECT sport, year, count(*) AS athlete_count, count(*) FILTER (WHERE total >= 1) AS medal_rows
FROM clean GROUP BY sport, year
"""

COUNTRY_MEDAL_CHANGE = CLEAN_RECORDS_CTE + """
SELECT country, year, total_medals,
       lag(year) OVER (PARTITION BY country ORDER BY year) AS prev_year,
       lag(total_medals) OVER (PARTITION BY country ORDER BY year) AS prev_total,
       total_medals - lag(total_medals) OVER (PARTITION BY country ORDER BY year) AS change
FROM (SELECT country, year, CAST(sum(total) AS BIGINT) AS total_medals FROM clean GROUP BY country, year)
"""

RUNNING_MEDAL_TOTALS_BY_COUNTRY = CLEAN_RECORDS_CTE + """
SELECT country, year, total_medals,
       CAST(sum(total_medals) OVER (PARTITION BY country ORDER BY year) AS BIGINT) AS running_total
FROM (SELECT country, year, CAST(sum(total) AS BIGINT) AS total_medals FROM clean GROUP BY country, year)
"""

TOP_ATHLETES_PER_COUNTRY = CLEAN_RECORDS_CTE + """
SELECT country, CAST(position AS INTEGER) AS position, athlete, total_gold
FROM (SELECT country, athlete, total_gold,
             row_number() OVER (PARTITION BY country ORDER BY total_gold DESC, athlete) AS position
      FROM (SELECT country, athlete, CAST(sum(gold) AS BIGINT) AS total_gold FROM clean GROUP BY country, athlete))
WHERE position <= 3
"""

GOLD_SHARE_BY_COUNTRY_YEAR = CLEAN_RECORDS_CTE + """
SELECT country, year, gold,
       CASE WHEN sum(gold) OVER (PARTITION BY year) = 0 THEN NULL
            ELSE CAST(gold AS DOUBLE) / sum(gold) OVER (PARTITION BY year) END AS share
FROM (SELECT country, year, CAST(sum(gold) AS BIGINT) AS gold FROM clean GROUP BY country, year)
"""

SPORT_NAME_VARIANTS = CLEAN_RECORDS_CTE + """
SELECT lower(sport) AS sport_key, list_sort(list(DISTINCT sport)) AS variants, count(*) AS records
FROM clean GROUP BY lower(sport)
HAVING count(DISTINCT sport) >= 2
"""

MEDAL_SUMMARY_CUBE = CLEAN_RECORDS_CTE + """
SELECT country, year, sport, count(*) AS records, count(*) FILTER (total >= 1) AS medal_records,
       count(DISTINCT athlete) AS athletes, CAST(sum(gold) AS BIGINT) AS total_gold, CAST(sum(total) AS BIGINT) AS total_medals
FROM clean GROUP BY CUBE (country, year, sport) HAVING count(*) > 0
"""

RESOLVE_ATHLETES = CLEAN_RECORDS_CTE + """,
steps AS (
  SELECT file_name, line_no, athlete, country, CAST(year AS BIGINT) - age AS born,
         CAST(year AS BIGINT) - age - lag(CAST(year AS BIGINT) - age)
           OVER (PARTITION BY athlete, country ORDER BY CAST(year AS BIGINT) - age, file_name, line_no) AS step
  FROM clean
),
persons AS (
  SELECT *, count(*) FILTER (step IS NULL OR step > 1)
           OVER (PARTITION BY athlete, country ORDER BY born, file_name, line_no ROWS UNBOUNDED PRECEDING) AS person
  FROM steps
)
SELECT file_name, line_no, athlete, country, min(born) OVER (PARTITION BY athlete, country, person) AS person_birth_year
FROM persons
"""
