, stored AS (
  SELECT table_name, lower(column_name) AS column_name,
         CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS physical_type
  FROM duckdb_columns()
  WHERE table_name IN ('trip_records', 'late_trip_records')
),
required AS (
  SELECT * FROM (VALUES
    ('tpep_pickup_datetime', 'timestamp_ntz'), ('tpep_dropoff_datetime', 'timestamp_ntz'),
    ('passenger_count', 'double'), ('trip_distance', 'double'), ('pulocationid', 'int'),
    ('dolocationid', 'int'), ('fare_amount', 'double'), ('tip_amount', 'double'),
    ('total_amount', 'double')) AS t(column_name, declared_type)
),
tabs AS (SELECT * FROM (VALUES ('trip_records'), ('late_trip_records')) AS t(table_name))
SELECT tabs.table_name, required.column_name, required.declared_type, stored.physical_type,
       CASE WHEN stored.physical_type IS NULL THEN 'missing'
            WHEN stored.physical_type = required.declared_type THEN 'ok' ELSE 'cast' END AS status
FROM tabs CROSS JOIN required
LEFT JOIN stored ON stored.table_name = tabs.table_name AND stored.column_name = required.column_name
