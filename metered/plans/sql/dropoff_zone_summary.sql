, dz AS (SELECT c.*, z.zone, z.borough FROM c JOIN z ON c.dolocationid = z.locationid)
SELECT zone AS "Zone", borough AS "Borough", count(*) AS dropoff_count,
       CAST((2 * sum(CAST(round(fare_amount * 1000000) AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000) AS DOUBLE) / 100 AS avg_fare,
       CAST((2 * sum(CAST(round(trip_distance * 1000000) AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000) AS DOUBLE) / 100 AS avg_distance
FROM dz GROUP BY zone, borough
ORDER BY dropoff_count DESC, "Zone", "Borough"
