"""Reference SQL (DuckDB dialect) for the typed archive and its corrections."""

from podium.plans.lines_sql import CLEAN_RECORDS_CTE

DROP_NULL_ROWS = """
SELECT * FROM medal_records
WHERE record_id IS NOT NULL AND athlete IS NOT NULL AND age IS NOT NULL AND country IS NOT NULL
  AND year IS NOT NULL AND date IS NOT NULL AND sport IS NOT NULL AND gold IS NOT NULL
  AND silver IS NOT NULL AND bronze IS NOT NULL AND total IS NOT NULL AND loaded_at IS NOT NULL
"""

RECORDS_MEDALS_PER_COUNTRY_YEAR = """
SELECT country, year, CAST(sum(total) AS BIGINT) AS total_medals
FROM medal_records GROUP BY country, year
ORDER BY total_medals NULLS FIRST, country NULLS FIRST, year NULLS FIRST
"""

RECORDS_TOP_GOLD_ATHLETES = """
SELECT athlete, CAST(coalesce(sum(gold), 0) AS BIGINT) AS total_gold
FROM medal_records WHERE athlete IS NOT NULL
GROUP BY athlete ORDER BY total_gold DESC, athlete LIMIT 10
"""

RECORDS_YOUNG_GOLD_ATHLETES = """
SELECT count(DISTINCT athlete) AS athlete_count
FROM medal_records WHERE athlete IS NOT NULL AND age < 20 AND gold >= 1
"""

RECORDS_YOUNGEST_GOLD_PER_YEAR = """
SELECT record_id, athlete, age, year, sport, gold, CAST(rnk AS INTEGER) AS rank
FROM (SELECT record_id, athlete, age, year, sport, gold,
             rank() OVER (PARTITION BY year ORDER BY age) AS rnk
      FROM medal_records WHERE gold >= 1 AND age IS NOT NULL AND year IS NOT NULL)
WHERE rnk = 1
"""

REPEATED_RECORDS = """
WITH counted AS (
  SELECT athlete, year, sport, record_id, count(*) OVER g AS records,
         coalesce(CAST(gold AS VARCHAR), 'null') || '|' || coalesce(CAST(silver AS VARCHAR), 'null')
         || '|' || coalesce(CAST(bronze AS VARCHAR), 'null') || '|' || coalesce(CAST(total AS VARCHAR), 'null') AS counts,
  FROM medal_records
  WHERE athlete IS NOT NULL AND year IS NOT NULL AND sport IS NOT NULL
  WINDOW g AS (PARTITION BY athlete, year, sport)
)
SELECT athlete, year, sport, record_id, records,
       min(counts) OVER (PARTITION BY athlete, year, sport) = max(counts) OVER (PARTITION BY athlete, year, sport) AS same_counts
FROM counted WHERE records >= 2
"""

CORRECTED_ARCHIVE_CTE = """
WITH feed AS (SELECT DISTINCT * FROM medal_corrections),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, correction_id DESC) AS rn
  FROM feed
),
winner AS (SELECT record_id, lower(trim(action)) AS action, gold, silver, bronze, total FROM ranked WHERE rn = 1),
corrected AS (
  SELECT r.record_id, r.athlete, r.age, r.country, r.year, r.date, r.sport,
         CASE WHEN w.action = 'update' THEN w.gold ELSE r.gold END AS gold,
         CASE WHEN w.action = 'update' THEN w.silver ELSE r.silver END AS silver,
         CASE WHEN w.action = 'update' THEN w.bronze ELSE r.bronze END AS bronze,
         CASE WHEN w.action = 'update' THEN w.total ELSE r.total END AS total,
         r.loaded_at
  FROM medal_records r LEFT JOIN winner w ON r.record_id = w.record_id
  WHERE w.action IS NULL OR w.action <> 'delete'
)
"""

APPLY_MEDAL_CORRECTIONS = CORRECTED_ARCHIVE_CTE + """
SELECT * FROM corrected
"""

CORRECTED_MEDALS_PER_COUNTRY_YEAR = CORRECTED_ARCHIVE_CTE + """
SELECT country, year, CAST(sum(total) AS BIGINT) AS total_medals
FROM corrected GROUP BY country, year
ORDER BY total_medals NULLS FIRST, country NULLS FIRST, year NULLS FIRST
"""

ARCHIVE_RECONCILIATION = CLEAN_RECORDS_CTE + """,
delivered AS (
  SELECT athlete, year, sport, count(*) AS line_rows, CAST(sum(total) AS BIGINT) AS line_total
  FROM clean GROUP BY athlete, year, sport
),
archived AS (
  SELECT athlete, year, sport, count(*) AS record_rows, CAST(sum(total) AS BIGINT) AS record_total
  FROM medal_records
  WHERE athlete IS NOT NULL AND year IS NOT NULL AND sport IS NOT NULL
  GROUP BY athlete, year, sport
)
SELECT coalesce(d.athlete, a.athlete) AS athlete, coalesce(d.year, a.year) AS year,
       coalesce(d.sport, a.sport) AS sport,
       coalesce(d.line_rows, 0) AS line_rows, coalesce(a.record_rows, 0) AS record_rows,
       d.line_total, a.record_total,
       CASE WHEN d.line_rows IS NULL THEN 'archive_only'
            WHEN a.record_rows IS NULL THEN 'lines_only' ELSE 'both' END AS status,
       d.line_total IS NOT DISTINCT FROM a.record_total AS totals_match
FROM delivered d FULL OUTER JOIN archived a
  ON d.athlete = a.athlete AND d.year = a.year AND d.sport = a.sport
"""

MEDAL_RECORD_HISTORY = """
WITH changes AS (
  SELECT record_id, changed_at, lower(trim(action)) AS action, gold, silver, bronze, total
  FROM (SELECT DISTINCT * FROM medal_corrections)
  QUALIFY row_number() OVER (PARTITION BY record_id, changed_at ORDER BY correction_id DESC) = 1
),
states AS (
  SELECT record_id, CAST(NULL AS TIMESTAMPTZ) AS valid_from, 'update' AS action, gold, silver, bronze, total FROM medal_records
  UNION ALL
  SELECT record_id, changed_at, action, gold, silver, bronze, total FROM changes WHERE record_id IN (SELECT record_id FROM medal_records)
),
spans AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY record_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM states
)
SELECT s.record_id, CAST(row_number() OVER (PARTITION BY s.record_id ORDER BY valid_from NULLS FIRST) AS INTEGER) AS version,
       valid_from, valid_to, athlete, country, year, sport, s.gold, s.silver, s.bronze, s.total
FROM spans s JOIN medal_records r ON s.record_id = r.record_id
WHERE s.action = 'update'
"""

LOAD_LINES_INTO_ARCHIVE = CLEAN_RECORDS_CTE + """
SELECT c.file_name, c.line_no, athlete, age, country, year, date, sport, gold, silver, bronze, total
FROM clean c JOIN (SELECT file_name, line_no, received_at FROM medal_lines) l ON c.file_name = l.file_name AND c.line_no = l.line_no
WHERE NOT EXISTS (SELECT 1 FROM medal_records r WHERE r.athlete = c.athlete AND r.year = c.year AND lower(r.sport) = lower(c.sport))
QUALIFY row_number() OVER (PARTITION BY athlete, year, lower(sport) ORDER BY l.received_at DESC, c.file_name DESC, c.line_no DESC) = 1
"""

APPLY_MONTHLY_CORRECTIONS = """
WITH last_of_month AS (
  SELECT DISTINCT record_id, date_trunc('month', changed_at AT TIME ZONE 'UTC')::DATE AS feed, changed_at, correction_id,
         lower(trim(action)) = 'delete' AS gone, gold, silver, bronze, total
  FROM medal_corrections WHERE record_id IN (SELECT record_id FROM medal_records)
  QUALIFY row_number() OVER (PARTITION BY record_id, feed ORDER BY changed_at DESC, correction_id DESC) = 1
), states AS (
  SELECT *, lag(gone) OVER w AS was_gone, {'g': gold, 's': silver, 'b': bronze, 't': total} AS now, lag(now) OVER w AS before
  FROM last_of_month WINDOW w AS (PARTITION BY record_id ORDER BY feed)
)
SELECT s.feed, s.record_id,
       CASE WHEN s.gone THEN 'deleted' WHEN coalesce(s.was_gone, false) THEN 'restored' ELSE 'updated' END AS change,
       CASE WHEN NOT s.gone THEN s.gold END AS gold, CASE WHEN NOT s.gone THEN s.silver END AS silver,
       CASE WHEN NOT s.gone THEN s.bronze END AS bronze, CASE WHEN NOT s.gone THEN s.total END AS total
FROM states s JOIN medal_records r ON r.record_id = s.record_id
WHERE (s.gone IS DISTINCT FROM coalesce(s.was_gone, false))
   OR (NOT s.gone AND s.now IS DISTINCT FROM CASE WHEN s.was_gone IS NULL THEN {'g': r.gold, 's': r.silver, 'b': r.bronze, 't': r.total} ELSE s.before END)
"""

CORRECTED_COUNTRY_TOTALS = CORRECTED_ARCHIVE_CTE + """
SELECT country, year, count(*) AS records, CAST(sum(gold) AS BIGINT) AS total_gold, CAST(sum(silver) AS BIGINT) AS total_silver,
       CAST(sum(bronze) AS BIGINT) AS total_bronze, CAST(sum(total) AS BIGINT) AS total_medals
FROM corrected GROUP BY country, year
"""
