"""DuckDB statements stating what the call-duration score jobs return."""

_COUNTS = """
WITH c AS (SELECT DISTINCT contact_id, duration, y FROM bank_contacts WHERE duration IS NOT NULL),
g AS (SELECT duration, COUNT(*) FILTER (WHERE y = 'yes') AS pos,
             COUNT(*) FILTER (WHERE y IS DISTINCT FROM 'yes') AS neg
      FROM c GROUP BY duration)
"""

DURATION_ROC_POINTS_SQL = _COUNTS + """
, t AS (SELECT SUM(pos) AS p, SUM(neg) AS n FROM g)
SELECT duration AS threshold,
       CASE WHEN n > 0 THEN CAST(SUM(neg) OVER (ORDER BY duration DESC) AS DOUBLE) / n END AS fpr,
       CASE WHEN p > 0 THEN CAST(SUM(pos) OVER (ORDER BY duration DESC) AS DOUBLE) / p END AS tpr
FROM g, t
ORDER BY threshold DESC
"""

DURATION_AUC_SQL = _COUNTS + """
, cum AS (SELECT pos, neg, SUM(pos) OVER (ORDER BY duration DESC) - pos AS above FROM g)
SELECT CASE WHEN SUM(pos) * SUM(neg) > 0
            THEN SUM(CAST(neg AS DOUBLE) * (above + CAST(pos AS DOUBLE) / 2)) / (SUM(pos) * SUM(neg)) END AS auc,
       CAST(COALESCE(SUM(pos), 0) AS BIGINT) AS positives,
       CAST(COALESCE(SUM(neg), 0) AS BIGINT) AS negatives
FROM cum
"""
