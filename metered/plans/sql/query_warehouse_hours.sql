SELECT hour_of_day, count(*) AS trip_count,
       CAST((2 * sum(CAST(round(fare_amount * 1000000) AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000) AS DOUBLE) / 100 AS avg_fare
FROM c WHERE hour_of_day BETWEEN 17 AND 19
GROUP BY hour_of_day ORDER BY hour_of_day
