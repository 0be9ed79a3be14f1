-- uses: all_trips
SELECT service_type AS taxi_type, pickup_datetime::DATE AS pickup_date, count(*) AS trip_count,
       count(*) FILTER (store_and_fwd_flag = 'Y') AS forwarded_trips,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM all_trips
WHERE year(pickup_datetime) IN (2019, 2020)
GROUP BY ALL
