, raw_m AS (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, count(*) AS raw_rows FROM r GROUP BY 1),
clean_m AS (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, count(*) AS clean_rows FROM c GROUP BY 1)
SELECT raw_m.month, raw_m.raw_rows, coalesce(clean_m.clean_rows, 0) AS clean_rows
FROM raw_m LEFT JOIN clean_m ON raw_m.month IS NOT DISTINCT FROM clean_m.month
ORDER BY raw_m.month NULLS LAST
