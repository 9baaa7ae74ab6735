SELECT borough AS "Borough", count(*) AS trips,
       round(CAST(count(*) AS DECIMAL(38, 10)) * 100 / (SELECT count(*) FROM c), 1)::DOUBLE AS share_pct
FROM cz GROUP BY borough
ORDER BY trips DESC, "Borough"
