-- R: both trip deliveries stacked by column name with the declared types;
-- D: R with known timestamps plus the derived measures;
-- C: the clean month. Rounding is half up on each value's decimal form;
-- report means are exact: sums of whole millionths, rounded half up with
-- integer division (the measures averaged are positive in C).
WITH r AS (
  SELECT CAST(vendorid AS BIGINT) AS vendorid,
         CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
         CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE) AS passenger_count,
         CAST(trip_distance AS DOUBLE) AS trip_distance,
         CAST(ratecodeid AS DOUBLE) AS ratecodeid,
         store_and_fwd_flag,
         CAST(pulocationid AS INTEGER) AS pulocationid,
         CAST(dolocationid AS INTEGER) AS dolocationid,
         CAST(payment_type AS BIGINT) AS payment_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, airport_fee,
         CAST(cbd_congestion_fee AS DOUBLE) AS cbd_congestion_fee
  FROM (SELECT * FROM trip_records UNION ALL BY NAME SELECT * FROM late_trip_records)
),
rd AS (
  SELECT *,
         round(CAST(CAST(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0
                         AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS trip_duration_mins,
         hour(tpep_pickup_datetime)::INTEGER AS hour_of_day
  FROM r
),
d AS (
  SELECT * EXCLUDE (hour_of_day),
         CASE WHEN trip_duration_mins > 0
              THEN round(CAST(CAST(trip_distance / (trip_duration_mins / 60.0) AS VARCHAR)
                              AS DECIMAL(38, 18)), 2)::DOUBLE
              ELSE 0.0 END AS speed_mph,
         hour_of_day
  FROM rd
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
),
early AS (
  SELECT * FROM d
  WHERE fare_amount > 0 AND fare_amount < 500
    AND trip_distance > 0 AND trip_distance < 100
    AND passenger_count > 0 AND passenger_count <= 6
    AND tip_amount >= 0 AND total_amount > 0
    AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
),
c AS (
  SELECT * FROM early
  WHERE trip_duration_mins > 0 AND trip_duration_mins < 180 AND speed_mph < 100
),
z AS (SELECT locationid, borough, zone, service_zone FROM zone_lookup),
cz AS (SELECT c.*, z.locationid, z.borough, z.zone, z.service_zone
       FROM c JOIN z ON c.pulocationid = z.locationid)
