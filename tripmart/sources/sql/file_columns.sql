-- The header columns of each file, with their snake-case name and their type in the fixed schema.
SELECT *,
       lower(regexp_replace(regexp_replace(trim(source_name, ' '), '([A-Z])([A-Z][a-z])', '\1_\2', 'g'),
                            '([a-z0-9])([A-Z])', '\1_\2', 'g')) AS column_name,
       CASE
           WHEN taxi_type = 'yellow' AND lower(source_name) IN ('ehail_fee', 'trip_type') THEN NULL
           WHEN taxi_type = 'yellow' AND lower(source_name) IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime')
             OR taxi_type = 'green' AND lower(source_name) IN ('lpep_pickup_datetime', 'lpep_dropoff_datetime')
               THEN 'time'
           WHEN lower(source_name) IN ('vendorid', 'passenger_count', 'ratecodeid', 'pulocationid', 'dolocationid',
                                       'payment_type', 'trip_type')
               THEN 'whole'
           WHEN lower(source_name) IN ('trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount',
                                       'tolls_amount', 'ehail_fee', 'improvement_surcharge', 'total_amount',
                                       'congestion_surcharge')
               THEN 'number'
       END AS declared
FROM (
    SELECT file_id, taxi_type, file_month, file_format, unnest(string_split(header_line, ',')) AS source_name,
           generate_subscripts(string_split(header_line, ','), 1)::INTEGER AS column_no
    FROM landed_files
)
