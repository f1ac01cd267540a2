"""What the profiling jobs return, as DuckDB statements."""

from __future__ import annotations

from tabwise.sources.tables import BANK_CATEGORICAL, BANK_NUMERIC

_SHARED = [*BANK_CATEGORICAL, "month", *BANK_NUMERIC]
_AGE = """CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN
  date_diff('year', try_cast(birth_date AS DATE), DATE '2026-07-01')
  - (strftime(try_cast(birth_date AS DATE), '%m%d') > '0701')::INT END"""


def _drift(column: str) -> str:
    number = column in BANK_NUMERIC
    later = _AGE if column == "age" else f'"{column}"'
    known = "v IS NOT NULL" if number else "v IS NOT NULL AND v <> 'unknown'"
    distance = (
        """(SELECT max(abs((SELECT count(*) FROM e WHERE v <= x.v) / nullif((SELECT count(*) FROM e), 0)::DOUBLE
              - (SELECT count(*) FROM l WHERE v <= x.v) / nullif((SELECT count(*) FROM l), 0)::DOUBLE))
            FROM (SELECT v FROM e UNION SELECT v FROM l) x)"""
        if number else
        """(SELECT sum(abs(coalesce(a.n, 0) / nullif((SELECT count(*) FROM e), 0)::DOUBLE
              - coalesce(b.n, 0) / nullif((SELECT count(*) FROM l), 0)::DOUBLE)) / 2
            FROM (SELECT v, count(*) AS n FROM e GROUP BY v) a FULL JOIN (SELECT v, count(*) AS n FROM l GROUP BY v) b USING (v))"""
    )
    return f"""SELECT * FROM (
      WITH e0 AS (SELECT DISTINCT contact_id, "{column}" AS v FROM bank_contacts),
           l0 AS (SELECT DISTINCT contact_id, {later} AS v FROM bank_birthdates),
           e AS (SELECT v FROM e0 WHERE {known}), l AS (SELECT v FROM l0 WHERE {known})
      SELECT '{column}' AS column_name,
             1 - (SELECT count(*) FROM e) / nullif((SELECT count(*) FROM e0), 0)::DOUBLE AS missing_earlier,
             1 - (SELECT count(*) FROM l) / nullif((SELECT count(*) FROM l0), 0)::DOUBLE AS missing_later,
             {distance} AS distance)"""


CAMPAIGN_DRIFT_SQL = " UNION ALL ".join(map(_drift, _SHARED)) + " ORDER BY distance DESC NULLS LAST, column_name"


def profile_of_text_sql(table: str, column: str) -> str:
    """The profile of one text column."""
    c = f'"{column}"'
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls,
      count(*) FILTER (trim({c}, ' ') = '') AS blanks, count(*) FILTER (lower(trim({c}, ' ')) = 'unknown') AS unknowns,
      count(*) FILTER (trim({c}, ' ') <> '' AND trim({c}, ' ') <> {c}) AS padded,
      count(DISTINCT {c}) AS distinct_values, NULL::DOUBLE AS smallest, NULL::DOUBLE AS largest FROM {table}"""


def profile_of_numbers_sql(table: str, column: str) -> str:
    """The profile of one numeric column."""
    value = f"nullif(\"{column}\"::DOUBLE, 'nan'::DOUBLE)"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, count(*) - count({value}) AS nulls,
      0 AS blanks, 0 AS unknowns, 0 AS padded, count(DISTINCT {value}) AS distinct_values,
      min({value}) AS smallest, max({value}) AS largest FROM {table}"""
