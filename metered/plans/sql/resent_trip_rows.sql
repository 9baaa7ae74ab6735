, main_rows AS (
  SELECT DISTINCT CAST(vendorid AS BIGINT) AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
         CAST(ratecodeid AS DOUBLE) AS ratecodeid, store_and_fwd_flag,
         CAST(pulocationid AS INTEGER) AS pulocationid, CAST(dolocationid AS INTEGER) AS dolocationid,
         CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee
  FROM trip_records
),
late_rows AS (
  SELECT CAST(vendorid AS BIGINT) AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
         CAST(ratecodeid AS DOUBLE) AS ratecodeid, store_and_fwd_flag,
         CAST(pulocationid AS INTEGER) AS pulocationid, CAST(dolocationid AS INTEGER) AS dolocationid,
         CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee
  FROM late_trip_records
)
SELECT 'late_trip_records' AS delivery, count(*) AS "rows",
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM main_rows m
         WHERE m.vendorid IS NOT DISTINCT FROM l.vendorid
           AND m.tpep_pickup_datetime IS NOT DISTINCT FROM l.tpep_pickup_datetime
           AND m.tpep_dropoff_datetime IS NOT DISTINCT FROM l.tpep_dropoff_datetime
           AND m.passenger_count IS NOT DISTINCT FROM l.passenger_count
           AND m.trip_distance IS NOT DISTINCT FROM l.trip_distance
           AND m.ratecodeid IS NOT DISTINCT FROM l.ratecodeid
           AND m.store_and_fwd_flag IS NOT DISTINCT FROM l.store_and_fwd_flag
           AND m.pulocationid IS NOT DISTINCT FROM l.pulocationid
           AND m.dolocationid IS NOT DISTINCT FROM l.dolocationid
           AND m.payment_type IS NOT DISTINCT FROM l.payment_type
           AND m.fare_amount IS NOT DISTINCT FROM l.fare_amount
           AND m.extra IS NOT DISTINCT FROM l.extra
           AND m.mta_tax IS NOT DISTINCT FROM l.mta_tax
           AND m.tip_amount IS NOT DISTINCT FROM l.tip_amount
           AND m.tolls_amount IS NOT DISTINCT FROM l.tolls_amount
           AND m.improvement_surcharge IS NOT DISTINCT FROM l.improvement_surcharge
           AND m.total_amount IS NOT DISTINCT FROM l.total_amount
           AND m.congestion_surcharge IS NOT DISTINCT FROM l.congestion_surcharge
           AND m.airport_fee IS NOT DISTINCT FROM l.airport_fee)) AS resent_rows
FROM late_rows l
