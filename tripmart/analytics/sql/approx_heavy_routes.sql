-- uses: all_trips
SELECT pu_location_id, do_location_id, count(*) AS approx_trips, (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM all_trips
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY 1, 2
QUALIFY approx_trips >= 0.001 * total_trips
