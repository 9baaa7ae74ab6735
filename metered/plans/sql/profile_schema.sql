, cols AS (
  SELECT table_name, CAST(column_index AS INTEGER) AS position, column_name,
         CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
  FROM duckdb_columns()
  WHERE table_name IN ('trip_records', 'late_trip_records', 'zone_lookup')
)
SELECT table_name, position, column_name, data_type FROM cols
