SELECT * REPLACE (
    lpep_pickup_datetime::VARCHAR AS lpep_pickup_datetime,
    lpep_dropoff_datetime::VARCHAR AS lpep_dropoff_datetime
)
FROM green_tripdata
