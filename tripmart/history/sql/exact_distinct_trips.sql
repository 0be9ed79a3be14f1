-- The true numbers behind the estimate of distinct trips.
-- uses: clean_trips
SELECT taxi_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(*) AS row_count,
       count(DISTINCT (vendor_id, pickup_datetime, pu_location_id, do_location_id, total_amount)) AS distinct_trips
FROM clean_trips
GROUP BY ALL
