"""DuckDB statements stating what the bank-campaign exploration jobs return.

``SELECT DISTINCT *`` stands for "one row per contact_id": rows sharing a
contact_id are exact copies.  The column ``default`` is a reserved word and is
quoted.
"""

#: Categorical client columns, in feature order (quoted for SQL).
_CATEGORICAL = ['job', 'marital', 'education', '"default"', 'housing',
                'loan', 'contact', 'day_of_week', 'poutcome', 'y']
_CATEGORY_NAMES = ", ".join(f"('{c.strip(chr(34))}', {i})" for i, c in enumerate(_CATEGORICAL))

_CONTACTS = "(SELECT DISTINCT * FROM bank_contacts)"

AVERAGE_AGE_SQL = f"SELECT AVG(age) AS avg_age FROM {_CONTACTS}"

DISTINCT_JOBS_SQL = "SELECT DISTINCT job FROM bank_contacts WHERE job IS NOT NULL ORDER BY job"

CONTACTS_PER_JOB_SQL = f"SELECT job, COUNT(*) AS n FROM {_CONTACTS} GROUP BY job"

AGE_BY_MARITAL_SQL = f"SELECT marital, AVG(age) AS avg_age, COUNT(*) AS n FROM {_CONTACTS} GROUP BY marital"

SUBSCRIPTION_RATE_BY_JOB_SQL = f"""
SELECT job, contacts, subscribed, subscribed / contacts AS rate
FROM (SELECT job, COUNT(*) AS contacts, COUNT(*) FILTER (WHERE y = 'yes') AS subscribed
      FROM {_CONTACTS} GROUP BY job)
ORDER BY rate DESC, job ASC NULLS LAST
"""

NUMERIC_MEANS_SQL = f"""
SELECT AVG(age) AS age, AVG(duration) AS duration, AVG(campaign) AS campaign, AVG(pdays) AS pdays,
       AVG(previous) AS previous, AVG(emp_var_rate) AS emp_var_rate, AVG(cons_price_idx) AS cons_price_idx,
       AVG(cons_conf_idx) AS cons_conf_idx, AVG(euribor3m) AS euribor3m, AVG(nr_employed) AS nr_employed
FROM {_CONTACTS}
"""

_KNOWN_COUNTS = f"""
names AS (SELECT * FROM (VALUES {_CATEGORY_NAMES}) t(column_name, position)),
long AS (UNPIVOT (SELECT {", ".join(_CATEGORICAL)} FROM {_CONTACTS})
         ON {", ".join(_CATEGORICAL)} INTO NAME column_name VALUE value),
counts AS (SELECT column_name, value, COUNT(*) AS n FROM long
           WHERE value IS NOT NULL AND value <> 'unknown' GROUP BY column_name, value),
best AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rn
                        FROM counts) WHERE rn = 1)
"""

CATEGORY_MODES_SQL = f"""
WITH {_KNOWN_COUNTS}
SELECT names.column_name, best.value AS mode, COALESCE(best.n, 0) AS n
FROM names LEFT JOIN best ON best.column_name = names.column_name
"""

_MODE_JOINS = "\n".join(
    f"LEFT JOIN best m{i} ON m{i}.column_name = '{c.strip(chr(34))}'" for i, c in enumerate(_CATEGORICAL))


def _filled_contacts() -> str:
    cols = []
    for i, c in enumerate(_CATEGORICAL):
        cols.append(f"CASE WHEN c.{c} IS NULL OR c.{c} = 'unknown' THEN COALESCE(m{i}.value, c.{c}) "
                    f"ELSE c.{c} END AS {c}")
    return (f"WITH {_KNOWN_COUNTS}, filled AS (SELECT c.contact_id, c.age, {', '.join(cols)} "
            f"FROM {_CONTACTS} c {_MODE_JOINS})")


UNKNOWN_CATEGORIES_FILLED_SQL = _filled_contacts() + """
SELECT b.contact_id, b.age, f.job, f.marital, f.education, f."default", f.housing, f.loan, f.contact,
       b.month, f.day_of_week, b.duration, b.campaign, b.pdays, b.previous, f.poutcome,
       b.emp_var_rate, b.cons_price_idx, b.cons_conf_idx, b.euribor3m, b.nr_employed, f.y
FROM filled f JOIN (SELECT DISTINCT * FROM bank_contacts) b ON b.contact_id = f.contact_id
"""

CATEGORY_INDEX_MAP_SQL = _filled_contacts() + f"""
, flong AS (UNPIVOT (SELECT {", ".join(_CATEGORICAL)} FROM filled)
            ON {", ".join(_CATEGORICAL)} INTO NAME column_name VALUE value),
fcounts AS (SELECT column_name, value, COUNT(*) AS n FROM flong GROUP BY column_name, value)
SELECT column_name, value, n,
       CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS INTEGER) AS category_index
FROM fcounts
"""

CREDIT_FLAGS_SQL = f"""
SELECT contact_id,
       CASE WHEN "default" = 'yes' THEN TRUE WHEN "default" = 'no' THEN FALSE END AS default_flag,
       CASE WHEN housing = 'yes' THEN TRUE WHEN housing = 'no' THEN FALSE END AS housing_flag,
       CASE WHEN loan = 'yes' THEN TRUE WHEN loan = 'no' THEN FALSE END AS loan_flag
FROM {_CONTACTS}
"""

_PREDICTORS = ["duration", "campaign", "pdays", "previous", "emp_var_rate",
               "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed"]

SCALED_PREDICTORS_SQL = f"""
WITH base AS (
  SELECT contact_id, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _PREDICTORS)} FROM {_CONTACTS}
), long AS (
  FROM base UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(_PREDICTORS)}))
), stats AS (
  SELECT column_name, AVG(value) AS m, STDDEV_SAMP(value) AS s FROM long GROUP BY column_name
)
SELECT l.contact_id, l.column_name,
       CASE WHEN s.s IS NULL OR s.s = 0 OR isnan(s.s) THEN 0.0 ELSE COALESCE((l.value - s.m) / s.s, 0.0) END AS scaled
FROM long l JOIN stats s USING (column_name)
"""

SUBSCRIPTION_RATE_BY_AGE_BAND_SQL = f"""
SELECT age_band, contacts, subscribed, subscribed / contacts AS rate
FROM (SELECT CAST(FLOOR(age / 10) * 10 AS INTEGER) AS age_band, COUNT(*) AS contacts,
             COUNT(*) FILTER (WHERE y = 'yes') AS subscribed
      FROM {_CONTACTS} WHERE age IS NOT NULL GROUP BY 1)
ORDER BY age_band
"""
