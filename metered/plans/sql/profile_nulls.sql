-- Missing values (null, or NaN in floating columns) per stored column.
, counts AS (
  SELECT 'trip_records' AS table_name, 'vendorid' AS column_name, count(*) FILTER (WHERE "vendorid" IS NULL) AS missing FROM trip_records
  UNION ALL SELECT 'trip_records' AS table_name, 'tpep_pickup_datetime' AS column_name, count(*) FILTER (WHERE "tpep_pickup_datetime" IS NULL) AS missing FROM trip_records
  UNION ALL SELECT 'trip_records' AS table_name, 'tpep_dropoff_datetime' AS column_name, count(*) FILTER (WHERE "tpep_dropoff_datetime" IS NULL) AS missing FROM trip_records
  UNION ALL SELECT 'trip_records' AS table_name, 'passenger_count' AS column_name, count(*) FILTER (WHERE "passenger_count" IS NULL OR isnan("passenger_count")) AS missing FROM trip_records
  UNION ALL SELECT 'trip_records' AS table_name, 'trip_distance' AS column_name, count(*) FILTER (WHERE "trip_distance" IS NULL OR isnan("trip_distance")) AS missing FROM trip_records
  UNION ALL SELECT 'trip_records' AS table_name, 'ratecodeid' AS column_name, count(*) FILTER (WHERE "ratecodeid" IS NULL OR isnan("ratecodeid")) AS missing FROM trip_records
  UNION ALL SELECT 'trip_records' AS table_name, 'store_and_fwd_flag' AS column_name, count(*) FILTER (WHERE "store_and_fwd_flag" IS NULL) AS missing FROM trip_records
  UNION ALL SELECT 'trip_records' AS table_name, 'pulocationid' AS column_name, count(*) FILTER (WHERE "pulocationid" IS NULL) AS missing FROM trip_records
  UNION ALL SELECT 'trip_records' AS table_name, 'dolocationid' AS column_name, count(*) FILTER (WHERE "dolocationid" IS NULL) AS missing FROM trip_records
  UNION ALL SELECT 'trip_records' AS table_name, 'payment_type' AS column_name, count(*) FILTER (WHERE "payment_type" IS NULL) AS missing FROM trip_records
  UNION ALL SELECT 'trip_records' AS table_name, 'fare_amount' AS column_name, count(*) FILTER (WHERE "fare_amount" IS NULL OR isnan("fare_amount")) AS missing FROM trip_records
  UNION ALL SELECT 'trip_records' AS table_name, 'extra' AS column_name, count(*) FILTER (WHERE "extra" IS NULL OR isnan("extra")) AS missing FROM trip_records
  UNION ALL SELECT 'trip_records' AS table_name, 'mta_tax' AS column_name, count(*) FILTER (WHERE "mta_tax" IS NULL OR isnan("mta_tax")) AS missing FROM trip_records
  UNION ALL SELECT 'trip_records' AS table_name, 'tip_amount' AS column_name, count(*) FILTER (WHERE "tip_amount" IS NULL OR isnan("tip_amount")) AS missing FROM trip_records
  UNION ALL SELECT 'trip_records' AS table_name, 'tolls_amount' AS column_name, count(*) FILTER (WHERE "tolls_amount" IS NULL OR isnan("tolls_amount")) AS missing FROM trip_records
  UNION ALL SELECT 'trip_records' AS table_name, 'improvement_surcharge' AS column_name, count(*) FILTER (WHERE "improvement_surcharge" IS NULL OR isnan("improvement_surcharge")) AS missing FROM trip_records
  UNION ALL SELECT 'trip_records' AS table_name, 'total_amount' AS column_name, count(*) FILTER (WHERE "total_amount" IS NULL OR isnan("total_amount")) AS missing FROM trip_records
  UNION ALL SELECT 'trip_records' AS table_name, 'congestion_surcharge' AS column_name, count(*) FILTER (WHERE "congestion_surcharge" IS NULL OR isnan("congestion_surcharge")) AS missing FROM trip_records
  UNION ALL SELECT 'trip_records' AS table_name, 'airport_fee' AS column_name, count(*) FILTER (WHERE "airport_fee" IS NULL OR isnan("airport_fee")) AS missing FROM trip_records
  UNION ALL SELECT 'late_trip_records' AS table_name, 'vendorid' AS column_name, count(*) FILTER (WHERE "vendorid" IS NULL) AS missing FROM late_trip_records
  UNION ALL SELECT 'late_trip_records' AS table_name, 'tpep_pickup_datetime' AS column_name, count(*) FILTER (WHERE "tpep_pickup_datetime" IS NULL) AS missing FROM late_trip_records
  UNION ALL SELECT 'late_trip_records' AS table_name, 'tpep_dropoff_datetime' AS column_name, count(*) FILTER (WHERE "tpep_dropoff_datetime" IS NULL) AS missing FROM late_trip_records
  UNION ALL SELECT 'late_trip_records' AS table_name, 'pulocationid' AS column_name, count(*) FILTER (WHERE "pulocationid" IS NULL) AS missing FROM late_trip_records
  UNION ALL SELECT 'late_trip_records' AS table_name, 'dolocationid' AS column_name, count(*) FILTER (WHERE "dolocationid" IS NULL) AS missing FROM late_trip_records
  UNION ALL SELECT 'late_trip_records' AS table_name, 'passenger_count' AS column_name, count(*) FILTER (WHERE "passenger_count" IS NULL) AS missing FROM late_trip_records
  UNION ALL SELECT 'late_trip_records' AS table_name, 'trip_distance' AS column_name, count(*) FILTER (WHERE "trip_distance" IS NULL OR isnan("trip_distance")) AS missing FROM late_trip_records
  UNION ALL SELECT 'late_trip_records' AS table_name, 'ratecodeid' AS column_name, count(*) FILTER (WHERE "ratecodeid" IS NULL) AS missing FROM late_trip_records
  UNION ALL SELECT 'late_trip_records' AS table_name, 'store_and_fwd_flag' AS column_name, count(*) FILTER (WHERE "store_and_fwd_flag" IS NULL) AS missing FROM late_trip_records
  UNION ALL SELECT 'late_trip_records' AS table_name, 'payment_type' AS column_name, count(*) FILTER (WHERE "payment_type" IS NULL) AS missing FROM late_trip_records
  UNION ALL SELECT 'late_trip_records' AS table_name, 'fare_amount' AS column_name, count(*) FILTER (WHERE "fare_amount" IS NULL OR isnan("fare_amount")) AS missing FROM late_trip_records
  UNION ALL SELECT 'late_trip_records' AS table_name, 'extra' AS column_name, count(*) FILTER (WHERE "extra" IS NULL OR isnan("extra")) AS missing FROM late_trip_records
  UNION ALL SELECT 'late_trip_records' AS table_name, 'mta_tax' AS column_name, count(*) FILTER (WHERE "mta_tax" IS NULL OR isnan("mta_tax")) AS missing FROM late_trip_records
  UNION ALL SELECT 'late_trip_records' AS table_name, 'tip_amount' AS column_name, count(*) FILTER (WHERE "tip_amount" IS NULL OR isnan("tip_amount")) AS missing FROM late_trip_records
  UNION ALL SELECT 'late_trip_records' AS table_name, 'tolls_amount' AS column_name, count(*) FILTER (WHERE "tolls_amount" IS NULL OR isnan("tolls_amount")) AS missing FROM late_trip_records
  UNION ALL SELECT 'late_trip_records' AS table_name, 'improvement_surcharge' AS column_name, count(*) FILTER (WHERE "improvement_surcharge" IS NULL OR isnan("improvement_surcharge")) AS missing FROM late_trip_records
  UNION ALL SELECT 'late_trip_records' AS table_name, 'congestion_surcharge' AS column_name, count(*) FILTER (WHERE "congestion_surcharge" IS NULL OR isnan("congestion_surcharge")) AS missing FROM late_trip_records
  UNION ALL SELECT 'late_trip_records' AS table_name, 'airport_fee' AS column_name, count(*) FILTER (WHERE "airport_fee" IS NULL OR isnan("airport_fee")) AS missing FROM late_trip_records
  UNION ALL SELECT 'late_trip_records' AS table_name, 'cbd_congestion_fee' AS column_name, count(*) FILTER (WHERE "cbd_congestion_fee" IS NULL OR isnan("cbd_congestion_fee")) AS missing FROM late_trip_records
  UNION ALL SELECT 'late_trip_records' AS table_name, 'total_amount' AS column_name, count(*) FILTER (WHERE "total_amount" IS NULL OR isnan("total_amount")) AS missing FROM late_trip_records
  UNION ALL SELECT 'zone_lookup' AS table_name, 'locationid' AS column_name, count(*) FILTER (WHERE "locationid" IS NULL) AS missing FROM zone_lookup
  UNION ALL SELECT 'zone_lookup' AS table_name, 'borough' AS column_name, count(*) FILTER (WHERE "borough" IS NULL) AS missing FROM zone_lookup
  UNION ALL SELECT 'zone_lookup' AS table_name, 'zone' AS column_name, count(*) FILTER (WHERE "zone" IS NULL) AS missing FROM zone_lookup
  UNION ALL SELECT 'zone_lookup' AS table_name, 'service_zone' AS column_name, count(*) FILTER (WHERE "service_zone" IS NULL) AS missing FROM zone_lookup
)
SELECT table_name, column_name, missing FROM counts
