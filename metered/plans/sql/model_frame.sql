SELECT fare_amount, trip_distance, hour_of_day, pulocationid, dolocationid,
       trip_duration_mins, passenger_count
FROM c
WHERE NOT (isnan(fare_amount) OR isnan(trip_distance) OR isnan(trip_duration_mins)
           OR isnan(passenger_count))
