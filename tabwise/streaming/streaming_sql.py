"""DuckDB statements stating what the streaming jobs hold once all input has arrived."""

GOOD_LOG_ROWS_SQL = """
SELECT site, url, views, size, hour, loaded_at FROM page_views WHERE views IS NOT NULL AND size IS NOT NULL
"""

ON_TIME_HOURLY_SITE_TOTALS_SQL = """
SELECT site, hour, CAST(COALESCE(SUM(views), 0) AS BIGINT) AS views, COUNT(*) AS "rows"
FROM page_views WHERE loaded_at <= hour + INTERVAL 25 HOUR GROUP BY site, hour
"""

CLEAN_CALLS_SQL = """
WITH c AS (SELECT DISTINCT * FROM call_log),
k AS (SELECT contact_id FROM bank_contacts UNION SELECT contact_id FROM bank_birthdates)
SELECT call_id, contact_id, call_ts, duration_s, lower(channel) AS channel, outcome, agent, logged_at
FROM c WHERE contact_id IN (SELECT contact_id FROM k)
"""

ON_TIME_DAILY_CALLS_SQL = """
WITH c AS (SELECT DISTINCT * FROM call_log)
SELECT contact_id, CAST(call_ts AS DATE) AS call_date, COUNT(*) AS calls,
       COUNT(*) FILTER (WHERE outcome = 'answered') AS answered,
       CAST(COALESCE(SUM(duration_s), 0) AS BIGINT) AS talk_seconds
FROM c WHERE logged_at <= CAST(CAST(call_ts AS DATE) AS TIMESTAMP) + INTERVAL 3 DAY
GROUP BY 1, 2
"""
