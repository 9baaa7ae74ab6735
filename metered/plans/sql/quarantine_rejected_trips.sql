, derived AS (
  SELECT r.*, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS secs FROM r
),
measured AS (
  SELECT *, round(CAST(CAST(secs / 60.0 AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS minutes FROM derived
),
checked AS (
  SELECT *,
         CASE WHEN minutes > 0
              THEN round(CAST(CAST(trip_distance / (minutes / 60.0) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE
              ELSE 0.0 END AS speed,
         list_filter([
           CASE WHEN NOT coalesce(fare_amount > 0 AND fare_amount < 500, false) THEN 'fare_range' END,
           CASE WHEN NOT coalesce(trip_distance > 0 AND trip_distance < 100, false) THEN 'distance_range' END,
           CASE WHEN NOT coalesce(passenger_count > 0 AND passenger_count <= 6, false) THEN 'passenger_range' END,
           CASE WHEN NOT coalesce(tip_amount >= 0, false) THEN 'tip_nonnegative' END,
           CASE WHEN NOT coalesce(total_amount > 0, false) THEN 'total_positive' END,
           CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
                  OR pulocationid IS NULL OR dolocationid IS NULL THEN 'required_present' END
         ], lambda x: x IS NOT NULL) AS early
  FROM measured
),
judged AS (
  SELECT * EXCLUDE (secs, minutes, speed, early),
         CASE WHEN len(early) > 0 THEN early
              ELSE list_filter([
                CASE WHEN NOT coalesce(minutes > 0 AND minutes < 180, false) THEN 'duration_range' END,
                CASE WHEN NOT coalesce(speed < 100, false) THEN 'speed_limit' END
              ], lambda x: x IS NOT NULL) END AS failed_rules
  FROM checked
)
SELECT * FROM judged WHERE len(failed_rules) > 0
