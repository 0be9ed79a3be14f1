-- uses: preferred_trips
SELECT DISTINCT ON (vendor_id, pickup_datetime, pu_location_id, do_location_id, total_amount) * EXCLUDE (preference)
FROM preferred_trips
WHERE pickup_datetime >= '2019-01-01' AND pickup_datetime < '2025-11-30'
ORDER BY preference
