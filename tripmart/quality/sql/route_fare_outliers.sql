-- uses: fct_trips
SELECT service_type, pickup_datetime, pu_location_id, do_location_id, fare_amount, q1, q3
FROM fct_trips
JOIN (
    SELECT pu_location_id, do_location_id,
           list(fare_amount ORDER BY fare_amount)[(count(*) + 3) // 4] AS q1,
           list(fare_amount ORDER BY fare_amount)[(3 * count(*) + 3) // 4] AS q3
    FROM fct_trips
    WHERE fare_amount > 0
    GROUP BY 1, 2
    HAVING count(*) >= 5
) USING (pu_location_id, do_location_id)
WHERE fare_amount > 0 AND (2 * (q1 - fare_amount) > 3 * (q3 - q1) OR 2 * (fare_amount - q3) > 3 * (q3 - q1))
