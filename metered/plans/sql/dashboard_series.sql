, hourly AS (
  SELECT hour_of_day, count(*) AS trip_count,
         CAST((2 * sum(CAST(round(fare_amount * 1000000) AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000) AS DOUBLE) / 100 AS avg_fare
  FROM c GROUP BY hour_of_day
),
top AS (
  SELECT zone, borough, count(*) AS pickup_count,
         row_number() OVER (ORDER BY count(*) DESC, zone, borough) AS ord
  FROM cz GROUP BY zone, borough
),
boroughs AS (
  SELECT borough, count(*) AS trip_count,
         row_number() OVER (ORDER BY count(*) DESC, borough) AS ord
  FROM cz GROUP BY borough
)
SELECT 'trips_by_hour' AS chart, CAST(row_number() OVER (ORDER BY hour_of_day) AS INTEGER) AS ord,
       CAST(hour_of_day AS VARCHAR) AS label, CAST(trip_count AS DOUBLE) AS value FROM hourly
UNION ALL
SELECT 'avg_fare_by_hour', CAST(row_number() OVER (ORDER BY hour_of_day) AS INTEGER),
       CAST(hour_of_day AS VARCHAR), avg_fare FROM hourly
UNION ALL
SELECT 'top_pickup_zones', CAST(ord AS INTEGER), zone || ' (' || borough || ')', CAST(pickup_count AS DOUBLE)
FROM top WHERE ord <= 50
UNION ALL
SELECT 'trips_by_borough', CAST(ord AS INTEGER), borough, CAST(trip_count AS DOUBLE) FROM boroughs
