, tbh AS (
  SELECT hour_of_day, count(*) AS n,
         CAST((2 * sum(CAST(round(fare_amount * 1000000) AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000) AS DOUBLE) / 100 AS fare,
         CAST((2 * sum(CAST(round(trip_distance * 1000000) AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000) AS DOUBLE) / 100 AS dist,
         CAST((2 * sum(CAST(round(trip_duration_mins * 1000000) AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000) AS DOUBLE) / 100 AS dur
  FROM c GROUP BY hour_of_day
),
tpz AS (
  SELECT zone, borough, count(*) AS n,
         CAST((2 * sum(CAST(round(fare_amount * 1000000) AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000) AS DOUBLE) / 100 AS fare,
         row_number() OVER (ORDER BY count(*) DESC, zone, borough) AS pos
  FROM cz GROUP BY zone, borough
),
bs AS (
  SELECT borough, count(*) AS n,
         CAST((2 * sum(CAST(round(fare_amount * 1000000) AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000) AS DOUBLE) / 100 AS fare,
         CAST((2 * sum(CAST(round(trip_distance * 1000000) AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000) AS DOUBLE) / 100 AS dist,
         row_number() OVER (ORDER BY count(*) DESC, borough) AS pos
  FROM cz GROUP BY borough
),
lines AS (
  SELECT 'trips_by_hour' AS report, 0 AS line_no,
         'hour_of_day,trip_count,avg_fare,avg_distance,avg_duration' AS line
  UNION ALL
  SELECT 'trips_by_hour', row_number() OVER (ORDER BY hour_of_day),
         concat_ws(',', hour_of_day, n, fare::VARCHAR, dist::VARCHAR, dur::VARCHAR)
  FROM tbh
  UNION ALL
  SELECT 'top_pickup_zones', 0, 'Zone,Borough,pickup_count,avg_fare'
  UNION ALL
  SELECT 'top_pickup_zones', pos,
         concat_ws(',',
                   CASE WHEN zone LIKE '%,%' OR zone LIKE '%"%' THEN '"' || replace(zone, '"', '""') || '"' ELSE zone END,
                   CASE WHEN borough LIKE '%,%' OR borough LIKE '%"%' THEN '"' || replace(borough, '"', '""') || '"' ELSE borough END,
                   n, fare::VARCHAR)
  FROM tpz WHERE pos <= 50
  UNION ALL
  SELECT 'borough_summary', 0, 'Borough,trip_count,avg_fare,avg_distance'
  UNION ALL
  SELECT 'borough_summary', pos,
         concat_ws(',',
                   CASE WHEN borough LIKE '%,%' OR borough LIKE '%"%' THEN '"' || replace(borough, '"', '""') || '"' ELSE borough END,
                   n, fare::VARCHAR, dist::VARCHAR)
  FROM bs
)
SELECT report, CAST(line_no AS INTEGER) AS line_no, line FROM lines
