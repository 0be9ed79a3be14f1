-- uses: fct_trips
WITH totals AS (
    SELECT service_type, date_trunc('quarter', pickup_datetime)::DATE AS quarter_start,
           count(*) AS trip_count, sum(total_amount) AS revenue
    FROM fct_trips
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT totals.*, earlier.revenue AS prior_revenue,
       (totals.revenue - earlier.revenue)::DOUBLE / nullif(earlier.revenue, 0)::DOUBLE AS growth
FROM totals
LEFT JOIN totals AS earlier
    ON earlier.service_type = totals.service_type AND earlier.quarter_start + INTERVAL 1 YEAR = totals.quarter_start
