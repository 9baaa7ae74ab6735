SELECT * FROM r
WHERE fare_amount > 0 AND fare_amount < 500
  AND trip_distance > 0 AND trip_distance < 100
  AND passenger_count > 0 AND passenger_count <= 6
  AND tip_amount >= 0 AND total_amount > 0
