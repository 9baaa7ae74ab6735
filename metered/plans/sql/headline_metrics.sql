, hourly AS (
  SELECT hour_of_day, count(*) AS trip_count,
         CAST((2 * sum(CAST(round(fare_amount * 1000000) AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000) AS DOUBLE) / 100 AS avg_fare
  FROM c GROUP BY hour_of_day
),
zones_ranked AS (
  SELECT zone AS "Zone", borough AS "Borough", count(*) AS pickup_count
  FROM cz GROUP BY zone, borough
)
(SELECT 'top_pickup_zone' AS metric, "Zone", "Borough", CAST(NULL AS INTEGER) AS hour_of_day,
        CAST(pickup_count AS DOUBLE) AS value
 FROM zones_ranked ORDER BY pickup_count DESC, "Zone", "Borough" LIMIT 1)
UNION ALL
(SELECT 'busiest_hour', NULL, NULL, hour_of_day, CAST(trip_count AS DOUBLE)
 FROM hourly ORDER BY trip_count DESC, hour_of_day LIMIT 1)
UNION ALL
(SELECT 'highest_avg_fare_hour', NULL, NULL, hour_of_day, avg_fare
 FROM hourly ORDER BY avg_fare DESC, hour_of_day LIMIT 1)
