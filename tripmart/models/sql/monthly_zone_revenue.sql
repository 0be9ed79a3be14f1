-- uses: fct_trips
SELECT date_trunc('month', pickup_datetime)::DATE AS revenue_month, service_type, pu_location_id, pickup_zone,
       sum(total_amount) AS revenue_monthly_total_amount, count(*) AS total_monthly_trips
FROM fct_trips
GROUP BY ALL
