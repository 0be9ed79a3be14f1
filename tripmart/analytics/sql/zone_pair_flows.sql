-- uses: fct_trips
WITH flows AS (
    SELECT pu_location_id, do_location_id, pickup_zone, dropoff_zone, count(*) AS trip_count,
           avg(trip_duration) FILTER (trip_duration > 0) AS avg_seconds
    FROM fct_trips
    GROUP BY ALL
)
SELECT flows.*, coalesce(back.trip_count, 0) AS return_trips, flows.trip_count - return_trips AS net_trips
FROM flows
LEFT JOIN flows AS back ON back.pu_location_id = flows.do_location_id AND back.do_location_id = flows.pu_location_id
