SELECT borough AS "Borough", count(*) AS "count"
FROM cz GROUP BY borough
ORDER BY "count" DESC, "Borough"
