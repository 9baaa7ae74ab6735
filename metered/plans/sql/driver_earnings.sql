, sums AS (
  SELECT hour_of_day, zone, borough, count(*) AS trips,
         sum(round(fare_amount * 1e6)::HUGEINT)::HUGEINT AS fare,
         sum(round(trip_distance * 1e6)::HUGEINT)::HUGEINT AS miles,
         sum(round(trip_duration_mins * 1e6)::HUGEINT)::HUGEINT AS minutes
  FROM cz GROUP BY hour_of_day, zone, borough
)
SELECT hour_of_day, zone AS "Zone", borough AS "Borough", trips,
       ((12000 * fare + minutes) // (2 * minutes)) / 100.0::DOUBLE AS fare_per_hour,
       ((200 * fare + miles) // (2 * miles)) / 100.0::DOUBLE AS fare_per_mile,
       ((12000 * miles + minutes) // (2 * minutes)) / 100.0::DOUBLE AS avg_speed
FROM sums
ORDER BY hour_of_day, fare_per_hour DESC, "Zone", "Borough"
