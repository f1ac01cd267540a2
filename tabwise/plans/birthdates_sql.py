"""DuckDB statements stating what the birth-date jobs return."""

_PARSED = """CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
     THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END"""

CONTACT_AGES_SQL = f"""
WITH p AS (SELECT DISTINCT contact_id, {_PARSED} AS b FROM bank_birthdates)
SELECT contact_id, b AS birth_date,
       CAST(year(DATE '2026-07-01') - year(b)
            - CASE WHEN month(b) > 7 OR (month(b) = 7 AND day(b) > 1) THEN 1 ELSE 0 END AS INTEGER) AS age
FROM p
"""

MALFORMED_BIRTH_DATES_SQL = f"""
SELECT DISTINCT contact_id, birth_date AS raw FROM bank_birthdates
WHERE birth_date IS NOT NULL AND ({_PARSED}) IS NULL
"""
