-- uses: all_trips
WITH sightings AS (
    SELECT service_type, vendor_id, pu_location_id, do_location_id, total_amount, pickup_datetime, count(*) AS copies
    FROM all_trips
    WHERE isfinite(total_amount)
    GROUP BY ALL
)
SELECT service_type, vendor_id, pu_location_id, do_location_id, total_amount,
       earlier.pickup_datetime AS earlier_pickup, later.pickup_datetime AS later_pickup,
       earlier.copies AS earlier_rows, later.copies AS later_rows
FROM sightings AS earlier
JOIN sightings AS later USING (service_type, vendor_id, pu_location_id, do_location_id, total_amount)
WHERE later_pickup > earlier_pickup AND later_pickup <= earlier_pickup + INTERVAL 10 SECONDS
