"""DuckDB statements stating what the page-view questions return.

Each constant is an independent statement of one question's answer over the
tables registered under their own names; the test suite compares the Spark jobs
in :mod:`tabwise.plans.pages` with them.
"""

TOTAL_VIEWS_BY_LANGUAGE_SQL = """
SELECT n.language, n.pagename, CAST(SUM(v.views) AS BIGINT) AS total_views
FROM page_views v
JOIN (SELECT DISTINCT site, language, pagename, url FROM page_names) n
  ON v.site = n.site AND v.url = n.url
GROUP BY n.language, n.pagename
ORDER BY total_views DESC NULLS LAST, n.language, n.pagename
"""

VIEWS_BY_LANGUAGE_AND_HOURLY_COUNT_SQL = """
SELECT n.language, v.views, CAST(SUM(v.views) AS BIGINT) AS total_views, COUNT(*) AS "rows"
FROM page_views v
JOIN (SELECT DISTINCT site, language, pagename, url FROM page_names) n
  ON v.site = n.site AND v.url = n.url
GROUP BY n.language, v.views
ORDER BY n.language, v.views NULLS LAST
"""

DAILY_TOPIC_VIEWS_SQL = """
SELECT n.language, n.pagename, CAST(v.hour AS DATE) AS day, CAST(SUM(v.views) AS BIGINT) AS views
FROM page_views v
JOIN (SELECT DISTINCT site, language, pagename, url FROM page_names) n
  ON v.site = n.site AND v.url = n.url
GROUP BY n.language, n.pagename, CAST(v.hour AS DATE)
"""

VIEWS_AND_NAMES_PER_PAGE_SQL = """
WITH v AS (
  SELECT site, url,
         COALESCE(LIST(views ORDER BY views) FILTER (WHERE views IS NOT NULL), []::BIGINT[]) AS views
  FROM page_views GROUP BY site, url
), n AS (
  SELECT site, url, LIST(pagename ORDER BY pagename) AS pagenames
  FROM (SELECT DISTINCT site, language, pagename, url FROM page_names) GROUP BY site, url
)
SELECT COALESCE(v.site, n.site) AS site, COALESCE(v.url, n.url) AS url,
       COALESCE(v.views, []::BIGINT[]) AS views, COALESCE(n.pagenames, []::VARCHAR[]) AS pagenames
FROM v FULL OUTER JOIN n ON v.site = n.site AND v.url = n.url
"""

HOURS_AND_VIEWS_PER_PAGE_SQL = """
SELECT site, url, COUNT(DISTINCT hour) AS hours,
       COALESCE(LIST(views ORDER BY views) FILTER (WHERE views IS NOT NULL), []::BIGINT[]) AS views
FROM page_views GROUP BY site, url
"""

LOG_TOTALS_SQL = """
SELECT COUNT(*) AS "rows", COUNT(views) AS counted_rows,
       CAST(SUM(views) AS BIGINT) AS total_views, CAST(SUM(size) AS BIGINT) AS total_size
FROM page_views
"""

TEN_MOST_VIEWED_PAGES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_views DESC, site, url) AS INTEGER) AS rank,
       site, url, total_views
FROM (SELECT site, url, CAST(SUM(views) AS BIGINT) AS total_views
      FROM page_views GROUP BY site, url HAVING SUM(views) IS NOT NULL)
ORDER BY rank
LIMIT 10
"""

LATE_ROWS_BY_SITE_SQL = """
SELECT site, COUNT(*) AS late_rows, CAST(COALESCE(SUM(views), 0) AS BIGINT) AS late_views,
       CAST(MAX(FLOOR(EPOCH(loaded_at - hour) / 3600)) AS BIGINT) AS max_delay_hours
FROM page_views
WHERE loaded_at > hour + INTERVAL 25 HOUR
GROUP BY site
"""

TEN_FASTEST_RISING_PAGES_SQL = """
WITH daily AS (
  SELECT site, url, CAST(hour AS DATE) AS day, CAST(COALESCE(SUM(views), 0) AS BIGINT) AS views
  FROM page_views GROUP BY site, url, CAST(hour AS DATE)
), rises AS (
  SELECT d.day, d.site, d.url, d.views, COALESCE(b.views, 0) AS views_before, d.views - COALESCE(b.views, 0) AS rise
  FROM daily d LEFT JOIN daily b ON b.site = d.site AND b.url = d.url AND b.day = d.day - 1
  WHERE d.day - 1 IN (SELECT day FROM daily)
)
SELECT day, ROW_NUMBER() OVER (PARTITION BY day ORDER BY rise DESC, site, url) AS position,
       site, url, views, views_before, rise
FROM rises WHERE rise > 0 QUALIFY position <= 10
"""
