SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS weekday,
       ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][isodow(tpep_pickup_datetime)] AS weekday_name,
       hour_of_day, count(*) AS trip_count,
       CAST((2 * sum(CAST(round(fare_amount * 1000000) AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000) AS DOUBLE) / 100 AS avg_fare
FROM c
GROUP BY 1, 2, hour_of_day
ORDER BY weekday, hour_of_day
