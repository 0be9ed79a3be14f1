-- uses: fct_trips
SELECT *,
       sum(day_revenue) OVER (
           PARTITION BY pu_location_id ORDER BY pickup_date RANGE INTERVAL 6 DAYS PRECEDING
       ) AS week_revenue,
       sum(day_revenue) OVER (
           PARTITION BY pu_location_id, date_trunc('month', pickup_date) ORDER BY pickup_date
       ) AS month_to_date_revenue
FROM (
    SELECT pu_location_id, pickup_datetime::DATE AS pickup_date, sum(coalesce(total_amount, 0)) AS day_revenue
    FROM fct_trips
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
)
