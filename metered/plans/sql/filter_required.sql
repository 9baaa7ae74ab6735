SELECT * FROM r
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
