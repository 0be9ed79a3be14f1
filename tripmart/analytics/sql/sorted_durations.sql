-- The true distributions behind the estimated duration quantiles.
-- uses: all_services
SELECT service_type, pu_location_id, list(duration ORDER BY duration) AS durations
FROM (SELECT *, date_sub('second', pickup_datetime, dropoff_datetime) AS duration FROM all_services)
WHERE pu_location_id IS NOT NULL AND duration > 0
GROUP BY ALL
