-- uses: preferred_trips
SELECT * EXCLUDE (preference), count(*) OVER copies AS copy_count
FROM preferred_trips
WINDOW copies AS (PARTITION BY pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount)
QUALIFY preference = min(preference) OVER copies
