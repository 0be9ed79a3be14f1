-- uses: fct_trips
SELECT (3 - grouping(service_type) - grouping(borough) - grouping(pu_location_id))::INTEGER AS depth,
       service_type, borough, pu_location_id,
       count(*) AS trip_count, sum(total_amount) AS revenue, sum(tip_amount) AS tips
FROM fct_trips
JOIN taxi_zone_lookup ON locationid = pu_location_id
GROUP BY ROLLUP (service_type, borough, pu_location_id)
HAVING count(*) > 0
