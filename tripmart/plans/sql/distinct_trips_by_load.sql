-- The fingerprinted table without its fingerprints.
SELECT DISTINCT *, CASE WHEN tpep_pickup_datetime < '2020-01-01' THEN 1 ELSE 2 END AS load_no
FROM yellow_tripdata
