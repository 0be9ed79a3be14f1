SELECT row_number() OVER (ORDER BY tpep_pickup_datetime, trip)::INTEGER AS row_no, *
FROM yellow_tripdata AS trip
QUALIFY row_no <= 10
