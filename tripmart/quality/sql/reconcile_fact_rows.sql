-- uses: exact_trips
SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(*) AS raw_rows,
       count(*) FILTER (fate = 'no vendor') AS no_vendor, count(*) FILTER (fate = 'no zone') AS null_location,
       count(*) FILTER (fate = 'unknown zone') AS unknown_location, count(*) FILTER (fate = 'fact') AS fact_rows,
       coalesce(sum(total_amount) FILTER (fate <> 'fact'), 0) AS lost_amount
FROM (
    SELECT *,
           CASE WHEN vendor_id IS NULL THEN 'no vendor'
                WHEN pu_location_id IS NULL OR do_location_id IS NULL THEN 'no zone'
                WHEN pu_location_id IN (SELECT locationid FROM taxi_zone_lookup)
                 AND do_location_id IN (SELECT locationid FROM taxi_zone_lookup) THEN 'fact'
                ELSE 'unknown zone' END AS fate
    FROM exact_trips
)
GROUP BY ALL
