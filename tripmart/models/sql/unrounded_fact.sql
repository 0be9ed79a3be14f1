-- The trips of the fact with their amounts as doubles.
-- uses: all_trips
SELECT *, date_sub('second', pickup_datetime, dropoff_datetime) AS trip_duration
FROM all_trips
WHERE vendor_id IS NOT NULL
  AND pu_location_id IN (SELECT locationid FROM taxi_zone_lookup)
  AND do_location_id IN (SELECT locationid FROM taxi_zone_lookup)
