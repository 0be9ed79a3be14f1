-- uses: monthly_zone_revenue
SELECT revenue_month, service_type,
       (row_number() OVER (peers ORDER BY revenue_monthly_total_amount DESC, pu_location_id))::INTEGER AS place,
       pu_location_id, pickup_zone, revenue_monthly_total_amount AS revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER peers, 0)::DOUBLE AS revenue_share
FROM monthly_zone_revenue
WHERE revenue_month IS NOT NULL AND revenue IS NOT NULL
WINDOW peers AS (PARTITION BY revenue_month, service_type)
QUALIFY place <= 5
