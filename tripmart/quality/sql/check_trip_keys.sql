-- uses: clean_trips
SELECT extracted_at, key_name, sum(copies)::BIGINT AS checked_rows,
       coalesce(sum(copies) FILTER (holds_null), 0)::BIGINT AS null_rows,
       count(*) FILTER (NOT holds_null AND copies > 1) AS repeated_keys,
       coalesce(sum(copies - 1) FILTER (NOT holds_null), 0)::BIGINT AS surplus_rows,
       null_rows = 0 AND repeated_keys = 0 AS passed
FROM (
    SELECT extracted_at, 'pickup_only' AS key_name, false AS holds_null, count(*) AS copies
    FROM clean_trips
    GROUP BY extracted_at, pickup_datetime
    UNION ALL
    SELECT extracted_at, 'staging',
           vendor_id IS NULL OR pu_location_id IS NULL OR do_location_id IS NULL OR total_amount IS NULL, count(*)
    FROM clean_trips
    GROUP BY extracted_at, vendor_id, pickup_datetime, pu_location_id, do_location_id, total_amount
    UNION ALL
    SELECT extracted_at, 'composite',
           dropoff_datetime IS NULL OR pu_location_id IS NULL OR do_location_id IS NULL OR fare_amount IS NULL,
           count(*)
    FROM clean_trips
    GROUP BY extracted_at, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount
)
GROUP BY extracted_at, key_name
