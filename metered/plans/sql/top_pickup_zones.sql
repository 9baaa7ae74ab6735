SELECT zone AS "Zone", borough AS "Borough", count(*) AS pickup_count,
       CAST((2 * sum(CAST(round(fare_amount * 1000000) AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000) AS DOUBLE) / 100 AS avg_fare
FROM cz GROUP BY zone, borough
ORDER BY pickup_count DESC, "Zone", "Borough"
LIMIT 50
