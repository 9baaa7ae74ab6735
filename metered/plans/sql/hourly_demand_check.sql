, hours AS (
  SELECT h AS hour_start, count(r.tpep_pickup_datetime) AS trips
  FROM unnest(generate_series(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-31 23:00', INTERVAL 1 HOUR)) t(h)
  LEFT JOIN r ON date_trunc('hour', r.tpep_pickup_datetime) = h
  GROUP BY h
)
SELECT a.hour_start, a.trips, median(b.trips) AS typical_trips,
       CASE WHEN median(b.trips) > 0 THEN a.trips / median(b.trips) END AS ratio
FROM hours a JOIN hours b
  ON dayofweek(a.hour_start) = dayofweek(b.hour_start) AND hour(a.hour_start) = hour(b.hour_start) AND a.hour_start <> b.hour_start
GROUP BY a.hour_start, a.trips
ORDER BY a.hour_start
