-- The true numbers behind the estimate of distinct routes.
-- uses: all_trips
SELECT service_type, grain, date_trunc(grain, pickup_datetime)::DATE AS period_start, count(*) AS trip_count,
       count(DISTINCT (pu_location_id, do_location_id)) AS distinct_routes
FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM all_trips)
WHERE pickup_datetime IS NOT NULL AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY ALL
