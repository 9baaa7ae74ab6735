SELECT pulocationid, count(*) AS trips
FROM c WHERE pulocationid NOT IN (SELECT locationid FROM z)
GROUP BY pulocationid
ORDER BY trips DESC, pulocationid
