-- uses: all_trips, stage_fhv
SELECT service_type, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, vendor_id FROM all_trips
UNION ALL
SELECT 'fhv', pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, NULL FROM stage_fhv
