-- Every batch row is newer than every stored one, so the newest copy of a key is the one that stays.
-- uses: preferred_trips
SELECT * EXCLUDE (preference),
       CASE WHEN extracted_at < '2022-05-01' THEN 'kept'
            WHEN min(extracted_at) OVER copies < '2022-05-01' THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM preferred_trips
WINDOW copies AS (PARTITION BY pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount)
QUALIFY preference = min(preference) OVER copies
