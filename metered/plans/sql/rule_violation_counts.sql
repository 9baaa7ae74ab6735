, flags AS (
  SELECT coalesce(fare_amount > 0 AND fare_amount < 500, false) AS f1,
         coalesce(trip_distance > 0 AND trip_distance < 100, false) AS f2,
         coalesce(passenger_count > 0 AND passenger_count <= 6, false) AS f3,
         coalesce(tip_amount >= 0, false) AS f4,
         coalesce(total_amount > 0, false) AS f5,
         (tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
          AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL) AS f6,
         coalesce(trip_duration_mins > 0 AND trip_duration_mins < 180, false) AS f7,
         coalesce(speed_mph < 100, false) AS f8
  FROM (SELECT r.*, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS secs FROM r) x
  LEFT JOIN LATERAL (
    SELECT round(CAST(CAST(secs / 60.0 AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS trip_duration_mins
  ) dur ON true
  LEFT JOIN LATERAL (
    SELECT CASE WHEN trip_duration_mins > 0
                THEN round(CAST(CAST(trip_distance / (trip_duration_mins / 60.0) AS VARCHAR)
                                AS DECIMAL(38, 18)), 2)::DOUBLE
                ELSE 0.0 END AS speed_mph
  ) sp ON true
)
SELECT * FROM (VALUES
  (1, 'fare_range', (SELECT count(*) FROM flags WHERE NOT f1)),
  (2, 'distance_range', (SELECT count(*) FROM flags WHERE NOT f2)),
  (3, 'passenger_range', (SELECT count(*) FROM flags WHERE NOT f3)),
  (4, 'tip_nonnegative', (SELECT count(*) FROM flags WHERE NOT f4)),
  (5, 'total_positive', (SELECT count(*) FROM flags WHERE NOT f5)),
  (6, 'required_present', (SELECT count(*) FROM flags WHERE NOT f6)),
  (7, 'duration_range', (SELECT count(*) FROM flags WHERE f1 AND f2 AND f3 AND f4 AND f5 AND f6 AND NOT f7)),
  (8, 'speed_limit', (SELECT count(*) FROM flags WHERE f1 AND f2 AND f3 AND f4 AND f5 AND f6 AND NOT f8))
) AS t(ord, rule, failed)
