-- Clean trips, numbered from the most to the least preferred copy.
-- uses: clean_trips
SELECT *, row_number() OVER (
    ORDER BY extracted_at DESC, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
             ratecode_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra,
             mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
             _source_url, taxi_type
) AS preference
FROM clean_trips
