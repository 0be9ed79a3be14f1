-- Every yellow and green row under common names, with amounts as doubles.
SELECT vendorid AS vendor_id, ratecodeid AS rate_code_id, pulocationid AS pu_location_id,
       dolocationid AS do_location_id, pickup_datetime, dropoff_datetime, store_and_fwd_flag,
       passenger_count, trip_distance, trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       ehail_fee, improvement_surcharge, total_amount, payment_type, congestion_surcharge, service_type
FROM (
    SELECT *, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
           1::BIGINT AS trip_type, 'yellow' AS service_type
    FROM yellow_tripdata
    UNION ALL BY NAME
    SELECT *, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
           'green' AS service_type
    FROM green_tripdata
)
