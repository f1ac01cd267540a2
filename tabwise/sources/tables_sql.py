"""DuckDB statement stating what the schema report returns."""

TABLE_COLUMNS_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('page_views', 'page_names', 'bank_contacts', 'bank_birthdates', 'call_log',
                     'passengers_train', 'passengers_test', 'passenger_outcomes', 'street_trees')
"""
