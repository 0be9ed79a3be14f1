-- uses: all_services
SELECT service_type, trip_end, location_id, count(*) AS trip_count
FROM (
    SELECT service_type, unnest(['pickup', 'dropoff']) AS trip_end,
           unnest([pu_location_id, do_location_id]) AS location_id
    FROM all_services
)
WHERE NOT EXISTS (FROM taxi_zone_lookup WHERE locationid = location_id)
GROUP BY ALL
