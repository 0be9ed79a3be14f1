-- The legs from which the quickest travel times are chained.
-- uses: fct_trips
SELECT pu_location_id, do_location_id, list(trip_duration ORDER BY trip_duration)[(count(*) + 1) // 2] AS leg_seconds
FROM fct_trips
WHERE pu_location_id <> do_location_id AND trip_duration BETWEEN 60 AND 10800
GROUP BY 1, 2
HAVING count(*) >= 3
