-- One running count per service, looked at whenever it changes and at the midnight before each dropoff.
-- uses: all_trips
WITH changes AS (
    SELECT service_type, unnest([pickup_datetime, dropoff_datetime, dropoff_datetime::DATE::TIMESTAMP]) AS instant,
           unnest([1, -1, 0]) AS change
    FROM all_trips
    WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOURS
), levels AS (
    SELECT service_type, instant, sum(sum(change)) OVER (PARTITION BY service_type ORDER BY instant) AS under_way
    FROM changes
    GROUP BY service_type, instant
)
SELECT DISTINCT ON (service_type, instant::DATE)
       service_type, instant::DATE AS service_date, under_way::BIGINT AS peak_trips, instant AS peak_at
FROM levels
WHERE under_way > 0
ORDER BY under_way DESC, instant
