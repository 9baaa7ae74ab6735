SELECT tpep_pickup_datetime, trip_distance, fare_amount, trip_duration_mins, hour_of_day, speed_mph
FROM c
ORDER BY tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount
LIMIT 5
