-- uses: monthly_zone_revenue
FROM monthly_zone_revenue
