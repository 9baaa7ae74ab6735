SELECT 'trip_records' AS table_name, (SELECT count(*) FROM trip_records) AS "rows",
       CAST((SELECT count(*) FROM (DESCRIBE trip_records)) AS INTEGER) AS "columns"
UNION ALL
SELECT 'late_trip_records', (SELECT count(*) FROM late_trip_records),
       CAST((SELECT count(*) FROM (DESCRIBE late_trip_records)) AS INTEGER)
UNION ALL
SELECT 'zone_lookup', (SELECT count(*) FROM zone_lookup),
       CAST((SELECT count(*) FROM (DESCRIBE zone_lookup)) AS INTEGER)
