"""DuckDB statements stating what the call-log jobs return."""

CALLS_PER_CLIENT_SQL = """
WITH c AS (SELECT DISTINCT contact_id FROM bank_contacts),
calls AS (SELECT DISTINCT * FROM call_log),
per AS (SELECT contact_id, COUNT(*) AS calls, COUNT(*) FILTER (WHERE outcome = 'answered') AS answered,
               MAX(call_ts) AS last_call_ts FROM calls GROUP BY contact_id)
SELECT c.contact_id, COALESCE(per.calls, 0) AS calls, COALESCE(per.answered, 0) AS answered, per.last_call_ts
FROM c LEFT JOIN per ON per.contact_id = c.contact_id
"""

SUBSCRIPTION_RATE_BY_CALLS_SQL = """
WITH c AS (SELECT DISTINCT contact_id, y FROM bank_contacts),
per AS (SELECT contact_id, COUNT(DISTINCT call_id) AS calls FROM call_log GROUP BY contact_id),
j AS (SELECT COALESCE(per.calls, 0) AS calls, c.y FROM c LEFT JOIN per ON per.contact_id = c.contact_id)
SELECT calls, contacts, subscribed, subscribed / contacts AS rate
FROM (SELECT calls, COUNT(*) AS contacts, COUNT(*) FILTER (WHERE y = 'yes') AS subscribed FROM j GROUP BY calls)
ORDER BY calls
"""

ANSWERED_BY_AGENT_AND_HOUR_SQL = """
SELECT agent, CAST(hour(call_ts) AS INTEGER) AS hour_of_day, COUNT(*) AS calls,
       COUNT(*) FILTER (WHERE outcome = 'answered') AS answered,
       COUNT(*) FILTER (WHERE outcome = 'answered') / COUNT(*) AS answered_share
FROM (SELECT DISTINCT * FROM call_log) GROUP BY agent, hour(call_ts)
"""

CLIENTS_TO_CALL_BACK_SQL = """
WITH log AS (SELECT DISTINCT call_id, contact_id, call_ts, outcome FROM call_log),
clients AS (
  SELECT contact_id FROM (SELECT contact_id, y FROM bank_contacts UNION ALL SELECT contact_id, y FROM bank_birthdates)
  GROUP BY contact_id HAVING NOT bool_or(coalesce(y = 'yes', false))
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY call_ts DESC, call_id DESC) AS back FROM log
),
success AS (SELECT contact_id, min(back) AS back FROM placed WHERE outcome = 'answered' GROUP BY contact_id)
SELECT p.contact_id, coalesce(s.back - 1, (SELECT count(*) FROM log l WHERE l.contact_id = p.contact_id)) AS attempts,
       (SELECT call_ts FROM placed q WHERE q.contact_id = p.contact_id AND q.back = s.back) AS last_reached_ts,
       p.call_ts AS last_call_ts, p.outcome AS last_outcome
FROM placed p JOIN clients USING (contact_id) LEFT JOIN success s USING (contact_id)
WHERE p.back = 1 AND p.outcome IS DISTINCT FROM 'answered'
"""
