-- uses: typed_trips
SELECT taxi_type,
       CASE WHEN pickup_datetime IS NULL THEN 'no_pickup'
            WHEN vendor_id IS NULL OR pu_location_id IS NULL OR do_location_id IS NULL OR total_amount IS NULL
                THEN 'null_key'
            WHEN fare_amount < 0 OR total_amount < 0 THEN 'negative_amount'
            WHEN trip_distance < 0 THEN 'negative_distance'
            ELSE 'valid' END AS outcome,
       count(*) AS row_count
FROM typed_trips
GROUP BY ALL
