SELECT trip_distance, trip_duration_mins, fare_amount,
       3.60 + 3.02 * trip_distance + 0.32 * trip_duration_mins AS published_fare,
       3.00 + 2.50 * trip_distance + 0.50 * trip_duration_mins AS meter_fare
FROM c
