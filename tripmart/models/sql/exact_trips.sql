-- All trips with exact money. An amount is rounded as it is written, not as it is stored in binary.
-- uses: all_trips
SELECT vendor_id, rate_code_id, pu_location_id, do_location_id, pickup_datetime, dropoff_datetime,
       store_and_fwd_flag, passenger_count, trip_distance, trip_type,
       TRY_CAST(COLUMNS('_amount$|^extra$|_tax$|_fee$|_surcharge$')::VARCHAR AS DECIMAL(38, 9)),
       payment_type, service_type
FROM all_trips
