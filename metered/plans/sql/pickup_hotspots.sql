SELECT zone AS "Zone", borough AS "Borough", count(*) AS "count"
FROM cz GROUP BY zone, borough
ORDER BY "count" DESC, "Zone", "Borough"
LIMIT 10
