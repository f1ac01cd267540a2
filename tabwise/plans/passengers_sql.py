"""DuckDB statements stating what the passenger jobs return."""

PASSENGERS_FILLED_SQL = """
WITH stats AS (
  SELECT AVG(Age) FILTER (WHERE Age IS NOT NULL AND NOT isnan(Age)) AS mean_age FROM passengers_train
), port AS (
  SELECT Embarked FROM passengers_train WHERE Embarked IS NOT NULL AND Embarked <> ''
  GROUP BY Embarked ORDER BY COUNT(*) DESC, Embarked LIMIT 1
), both_sets AS (
  SELECT PassengerId, 'train' AS "set", Age, Embarked FROM passengers_train
  UNION ALL
  SELECT PassengerId, 'test' AS "set", Age, Embarked FROM passengers_test
)
SELECT PassengerId, "set",
       CASE WHEN Age IS NULL OR isnan(Age) THEN stats.mean_age ELSE CAST(Age AS DOUBLE) END AS age,
       CASE WHEN Embarked IS NULL OR Embarked = '' THEN COALESCE((SELECT Embarked FROM port), Embarked)
            ELSE Embarked END AS embarked
FROM both_sets, stats
"""

MOST_COMMON_PORT_SQL = """
SELECT b.Embarked AS embarked, COALESCE(b.n, 0) AS n
FROM (SELECT 1 AS one) d
LEFT JOIN (SELECT Embarked, COUNT(*) AS n FROM passengers_train
           WHERE Embarked IS NOT NULL AND Embarked <> ''
           GROUP BY Embarked ORDER BY n DESC, Embarked LIMIT 1) b ON TRUE
"""

NAME_WORD_COUNTS_SQL = r"""
WITH names AS (
  SELECT PassengerId, Name FROM passengers_train UNION ALL SELECT PassengerId, Name FROM passengers_test
), words AS (
  SELECT PassengerId, lower(unnest(regexp_extract_all(Name, '\p{L}+'))) AS word FROM names
)
SELECT PassengerId, word, CAST(COUNT(*) AS INTEGER) AS n FROM words GROUP BY PassengerId, word
"""

PASSENGERS_BY_SEX_SQL = """
SELECT Sex AS sex, COUNT(*) FILTER (WHERE s = 'train') AS n_train, COUNT(*) FILTER (WHERE s = 'test') AS n_test
FROM (SELECT Sex, 'train' AS s FROM passengers_train UNION ALL SELECT Sex, 'test' AS s FROM passengers_test)
GROUP BY Sex
"""

SURVIVAL_RATE_BY_CLASS_SEX_SQL = """
SELECT pclass, sex, passengers, survivors, survivors / passengers AS rate
FROM (SELECT Pclass AS pclass, Sex AS sex, COUNT(*) AS passengers,
             COUNT(*) FILTER (WHERE Survived = 1) AS survivors
      FROM passengers_train GROUP BY Pclass, Sex)
ORDER BY pclass, sex
"""

WOMEN_SURVIVE_OUTCOMES_SQL = """
SELECT o.Survived AS survived, CASE WHEN t.Sex = 'female' THEN 1 ELSE 0 END AS prediction, COUNT(*) AS n
FROM passengers_test t JOIN passenger_outcomes o ON o.PassengerId = t.PassengerId
GROUP BY 1, 2
"""

SURVIVAL_RATE_BY_PORT_SQL = """
SELECT embarked, passengers, survivors, survivors / passengers AS rate
FROM (SELECT Embarked AS embarked, COUNT(*) AS passengers, COUNT(*) FILTER (WHERE Survived = 1) AS survivors
      FROM passengers_train GROUP BY Embarked)
ORDER BY embarked NULLS LAST
"""
