SELECT *
FROM yellow_tripdata
WHERE payment_type = 1
  AND vendorid IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
  AND tpep_pickup_datetime >= '2019-01-01 00:00:00' AND tpep_pickup_datetime <= '2019-12-31 00:00:00'
