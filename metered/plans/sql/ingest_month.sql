SELECT 'raw_trips' AS dataset, count(*) AS "rows" FROM r
UNION ALL
SELECT 'zone_lookup', count(*) FROM zone_lookup
