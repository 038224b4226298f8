r"""Reference SQL (DuckDB dialect) for the line-level queries.

Each constant states, over tables registered as views under their own names
(``medal_lines``, ``precleaned_lines``, ...), what the matching query
returns. Tests run them on DuckDB and compare with the Spark results; they
are written independently of the Spark plans, e.g. integers are checked with
a pattern plus a cast rather than Spark's ``try_cast``.

``CLEAN_RECORDS_CTE`` is the shared prefix that splits, trims, types and
classifies each delivered line. A field is trimmed of characters
U+0000..U+0020 at both ends.
"""

CLEAN_RECORDS_CTE = r"""
WITH line_split AS (
  SELECT file_name, line_no, received_at, value, string_split(value, ',') AS p
  FROM medal_lines
),
line_fields AS (
  SELECT file_name, line_no, received_at, value, len(p) AS field_count,
         regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS athlete,
         regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS age,
         regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country,
         regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS year,
         regexp_replace(p[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS date,
         regexp_replace(p[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sport,
         regexp_replace(p[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS gold,
         regexp_replace(p[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS silver,
         regexp_replace(p[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bronze,
         regexp_replace(p[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS total
  FROM line_split
),
line_typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(age, '[+-]?[0-9]+') THEN TRY_CAST(age AS INTEGER) END AS age_int,
         CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year_int,
         CASE WHEN regexp_full_match(gold, '[+-]?[0-9]+') THEN TRY_CAST(gold AS INTEGER) END AS gold_int,
         CASE WHEN regexp_full_match(silver, '[+-]?[0-9]+') THEN TRY_CAST(silver AS INTEGER) END AS silver_int,
         CASE WHEN regexp_full_match(bronze, '[+-]?[0-9]+') THEN TRY_CAST(bronze AS INTEGER) END AS bronze_int,
         CASE WHEN regexp_full_match(total, '[+-]?[0-9]+') THEN TRY_CAST(total AS INTEGER) END AS total_int
  FROM line_fields
),
line_outcomes AS (
  SELECT *,
         CASE WHEN field_count < 10 THEN 'short'
              WHEN athlete = '' OR age = '' OR country = '' OR year = '' OR date = ''
                OR sport = '' OR gold = '' OR silver = '' OR bronze = '' OR total = '' THEN 'blank'
              WHEN age_int IS NULL OR year_int IS NULL OR gold_int IS NULL
                OR silver_int IS NULL OR bronze_int IS NULL OR total_int IS NULL THEN 'bad_integer'
         END AS reason
  FROM line_typed
),
clean AS (
  SELECT file_name, line_no, athlete, age_int AS age, country, year_int AS year, date, sport,
         gold_int AS gold, silver_int AS silver, bronze_int AS bronze, total_int AS total
  FROM line_outcomes
  WHERE reason IS NULL
)
"""

INGEST_RECORDS = CLEAN_RECORDS_CTE + """
SELECT file_name, line_no, athlete, age, country, year, date, sport, gold, silver, bronze, total
FROM line_fields
"""

DROP_BLANK_ROWS = CLEAN_RECORDS_CTE + """
SELECT file_name, line_no, athlete, age, country, year, date, sport, gold, silver, bronze, total
FROM line_fields
WHERE coalesce(athlete <> '' AND age <> '' AND country <> '' AND year <> '' AND date <> ''
           AND sport <> '' AND gold <> '' AND silver <> '' AND bronze <> '' AND total <> '', false)
"""

INCOMPLETE_ROWS = CLEAN_RECORDS_CTE + """
SELECT file_name, line_no, athlete, age, country, year, date, sport, gold, silver, bronze, total
FROM line_fields
WHERE athlete IS NULL OR age IS NULL OR country IS NULL OR year IS NULL OR date IS NULL
   OR sport IS NULL OR gold IS NULL OR silver IS NULL OR bronze IS NULL OR total IS NULL
   OR athlete = '' OR age = '' OR country = '' OR year = '' OR date = ''
   OR sport = '' OR gold = '' OR silver = '' OR bronze = '' OR total = ''
"""

CLEAN_BY_EXCEPT = CLEAN_RECORDS_CTE + """
SELECT athlete, age, country, year, date, sport, gold, silver, bronze, total FROM line_fields
EXCEPT
SELECT athlete, age, country, year, date, sport, gold, silver, bronze, total FROM line_fields
WHERE athlete IS NULL OR age IS NULL OR country IS NULL OR year IS NULL OR date IS NULL
   OR sport IS NULL OR gold IS NULL OR silver IS NULL OR bronze IS NULL OR total IS NULL
   OR athlete = '' OR age = '' OR country = '' OR year = '' OR date = ''
   OR sport = '' OR gold = '' OR silver = '' OR bronze = '' OR total = ''
"""

CLEAN_RECORDS = CLEAN_RECORDS_CTE + """
SELECT * FROM clean
"""

CLEAN_RECORDS_WITHOUT_LINE = CLEAN_RECORDS_CTE + """
SELECT athlete, age, country, year, date, sport, gold, silver, bronze, total FROM clean
"""

VALIDATE_MEDAL_LINES = CLEAN_RECORDS_CTE + """
SELECT file_name, line_no, reason FROM line_outcomes WHERE reason IS NOT NULL
"""

ROW_COUNT_AUDIT = CLEAN_RECORDS_CTE + """
SELECT count(*) AS raw_rows,
       count(*) FILTER (WHERE field_count >= 10 AND athlete <> '' AND age <> '' AND country <> ''
                          AND year <> '' AND date <> '' AND sport <> '' AND gold <> ''
                          AND silver <> '' AND bronze <> '' AND total <> '') AS nonblank_rows,
       count(*) FILTER (WHERE reason IS NULL) AS clean_rows
FROM line_outcomes
"""

AUDIT_BY_FILE = CLEAN_RECORDS_CTE + """
SELECT file_name,
       min(received_at) AS received_at,
       count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS clean_rows,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_rows,
       coalesce(bool_or(line_no = 1 AND field_count >= 10
                        AND lower(athlete) = 'athlete' AND lower(age) = 'age'
                        AND lower(country) = 'country' AND lower(year) = 'year'
                        AND lower(date) = 'date' AND lower(sport) = 'sport'
                        AND lower(gold) = 'gold' AND lower(silver) = 'silver'
                        AND lower(bronze) = 'bronze' AND lower(total) = 'total'), false) AS has_header
FROM line_outcomes
GROUP BY file_name
"""

DUPLICATE_LINES = """
SELECT value, count(*) AS occurrences, count(DISTINCT file_name) AS files,
       min(received_at) AS first_received
FROM medal_lines
GROUP BY value
HAVING count(*) >= 2
"""

PREVIEW_ROWS = CLEAN_RECORDS_CTE + """
SELECT * FROM clean ORDER BY file_name, line_no LIMIT 20
"""

TOTAL_MISMATCH_ROWS = CLEAN_RECORDS_CTE + """
SELECT file_name, line_no, athlete, gold, silver, bronze, total,
       CAST(total AS BIGINT) - (CAST(gold AS BIGINT) + silver + bronze) AS diff
FROM clean
WHERE CAST(total AS BIGINT) <> CAST(gold AS BIGINT) + silver + bronze
"""

SCAN_LINES = """
SELECT value FROM medal_lines
"""

PRECLEANED_CTE = """
WITH pre_split AS (
  SELECT line_no, string_split(value, ',') AS p FROM precleaned_lines
),
pre AS (
  SELECT line_no, p[1] AS athlete, CAST(p[2] AS INTEGER) AS age, p[3] AS country,
         CAST(p[4] AS INTEGER) AS year, p[5] AS date, p[6] AS sport,
         CAST(p[7] AS INTEGER) AS gold, CAST(p[8] AS INTEGER) AS silver,
         CAST(p[9] AS INTEGER) AS bronze, CAST(p[10] AS INTEGER) AS total
  FROM pre_split
)
"""

LOAD_PRECLEANED = PRECLEANED_CTE + """
SELECT * FROM pre
"""

FIRST_OCCURRENCE_OF_EACH_LINE = """
SELECT file_name, line_no, received_at, value
FROM (SELECT *, row_number() OVER (PARTITION BY value ORDER BY received_at, file_name, line_no) AS rn
      FROM medal_lines)
WHERE rn = 1
"""

QUARANTINE_BY_REASON = CLEAN_RECORDS_CTE + """
SELECT file_name, reason, count(*) AS lines
FROM line_outcomes WHERE reason IS NOT NULL
GROUP BY file_name, reason ORDER BY file_name, reason
"""

PRECLEANED_EXTRACT = CLEAN_RECORDS_CTE + r"""
SELECT concat_ws(',', athlete, age, country, year,
                 CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                      THEN concat_ws('-', date[7:10], date[4:5], date[1:2]) ELSE date END,
                 sport, gold, silver, bronze, total) AS value
FROM clean
"""
