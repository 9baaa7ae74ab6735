SELECT *, year(tpep_pickup_datetime)::INTEGER AS pickup_year, month(tpep_pickup_datetime)::INTEGER AS pickup_month
FROM c
