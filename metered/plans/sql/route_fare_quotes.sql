SELECT p.zone AS pickup_zone, p.borough AS pickup_borough, q.zone AS dropoff_zone, q.borough AS dropoff_borough,
       count(*) AS trips,
       quantile_cont(fare_amount, 0.25) AS fare_low,
       quantile_cont(fare_amount, 0.5) AS fare_mid,
       quantile_cont(fare_amount, 0.75) AS fare_high,
       quantile_cont(trip_duration_mins, 0.5) AS duration_mid
FROM c JOIN z p ON c.pulocationid = p.locationid JOIN z q ON c.dolocationid = q.locationid
GROUP BY p.zone, p.borough, q.zone, q.borough
