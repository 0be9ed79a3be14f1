-- uses: unrounded_fact
SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(*) AS trip_count,
       quantile_cont(fare_amount, 0.5) AS p50, quantile_cont(fare_amount, 0.9) AS p90,
       quantile_cont(fare_amount, 0.99) AS p99
FROM unrounded_fact
WHERE pickup_datetime IS NOT NULL AND isfinite(fare_amount) AND fare_amount > 0
GROUP BY ALL
