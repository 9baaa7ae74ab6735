, vals AS (
  SELECT 1 AS pos, 'fare_amount' AS column_name, fare_amount AS value FROM r
  UNION ALL SELECT 2, 'trip_distance', trip_distance FROM r
  UNION ALL SELECT 3, 'passenger_count', passenger_count FROM r
  UNION ALL SELECT 4, 'tip_amount', tip_amount FROM r
),
ok AS (SELECT * FROM vals WHERE value IS NOT NULL AND NOT isnan(value))
SELECT column_name, count(*) AS "count", avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS "min", quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS "max"
FROM ok GROUP BY pos, column_name ORDER BY pos
