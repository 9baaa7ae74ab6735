SELECT zone AS "Zone", borough AS "Borough", count(*) AS pickup_count
FROM cz GROUP BY zone, borough
