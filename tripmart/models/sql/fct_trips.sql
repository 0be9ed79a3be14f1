-- uses: union_trips, dim_vendors
SELECT vendor_id, vendor_name, service_type, rate_code_id,
       pu_location_id, (SELECT zone FROM taxi_zone_lookup WHERE locationid = pu_location_id) AS pickup_zone,
       do_location_id, (SELECT zone FROM taxi_zone_lookup WHERE locationid = do_location_id) AS dropoff_zone,
       union_trips.* EXCLUDE (vendor_id, service_type, rate_code_id, pu_location_id, do_location_id),
       date_sub('second', pickup_datetime, dropoff_datetime) AS trip_duration
FROM union_trips
JOIN dim_vendors USING (vendor_id)
WHERE pu_location_id IN (SELECT locationid FROM taxi_zone_lookup)
  AND do_location_id IN (SELECT locationid FROM taxi_zone_lookup)
