SELECT hour_of_day, count(*) AS "rows" FROM c GROUP BY hour_of_day ORDER BY hour_of_day
