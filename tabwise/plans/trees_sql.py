"""DuckDB statements stating what the street-tree jobs return."""

TREES_PER_SPECIES_SQL = """
SELECT espece AS species, COUNT(*) AS n FROM street_trees
WHERE espece IS NOT NULL AND espece <> '' GROUP BY espece ORDER BY species
"""

TREES_PER_SPECIES_VALUE_SQL = """
SELECT espece AS species, COUNT(*) AS n FROM street_trees GROUP BY espece ORDER BY species NULLS LAST
"""

HEIGHT_BY_SPECIES_SQL = """
SELECT espece AS species, COUNT(*) AS trees, COUNT(*) FILTER (WHERE hauteurenm > 0) AS measured,
       AVG(CAST(hauteurenm AS DOUBLE)) FILTER (WHERE hauteurenm > 0) AS mean_height
FROM street_trees WHERE espece IS NOT NULL AND espece <> '' GROUP BY espece
"""

TYPED_TREES_SQL = """
WITH t AS (
  SELECT tree_id, circonfere, geom_x_y, dateplanta,
         CASE WHEN regexp_full_match(trim(circonfere), '[0-9]+') THEN TRY_CAST(trim(circonfere) AS INTEGER) END
           AS circumference,
         string_split(geom_x_y, ',') AS parts,
         COALESCE(
           CASE WHEN regexp_full_match(dateplanta, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(dateplanta, '%Y-%m-%d') AS DATE) END,
           CASE WHEN regexp_full_match(dateplanta, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(dateplanta, '%d/%m/%Y') AS DATE) END) AS planted
  FROM street_trees
), u AS (
  SELECT *, CASE WHEN len(parts) = 2 THEN TRY_CAST(trim(parts[1]) AS DOUBLE) END AS latitude,
            CASE WHEN len(parts) = 2 THEN TRY_CAST(trim(parts[2]) AS DOUBLE) END AS longitude
  FROM t
)
SELECT tree_id, circumference, latitude, longitude, planted,
       list_filter([CASE WHEN circonfere IS NOT NULL AND circumference IS NULL THEN 'circonfere' END,
                    CASE WHEN geom_x_y IS NOT NULL AND (latitude IS NULL OR longitude IS NULL) THEN 'geom_x_y' END,
                    CASE WHEN dateplanta IS NOT NULL AND planted IS NULL THEN 'dateplanta' END],
                   lambda x: x IS NOT NULL) AS bad_columns
FROM u
"""
