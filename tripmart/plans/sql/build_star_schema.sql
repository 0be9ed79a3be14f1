-- uses: stage_yellow, stage_green, stage_fhv, union_trips, dim_vendors, fct_trips, monthly_zone_revenue
SELECT 'stg_yellow_tripdata' AS model_name, 'table' AS stored_as, count(*) AS row_count,
       count(*) FILTER (payment_type NOT BETWEEN 1 AND 5) AS test_violations
FROM stage_yellow
UNION ALL
SELECT 'stg_green_tripdata', 'table', count(*), count(*) FILTER (payment_type NOT BETWEEN 1 AND 5) FROM stage_green
UNION ALL SELECT 'stg_fhv_tripdata', 'table', count(*), NULL FROM stage_fhv
UNION ALL SELECT 'taxi_zone_lookup', 'table', count(*), NULL FROM taxi_zone_lookup
UNION ALL SELECT 'starter_ids', 'table', 2, NULL
UNION ALL SELECT 'starter_id_one', 'table', 1, NULL
UNION ALL SELECT 'int_trips_unioned', 'view', count(*), NULL FROM union_trips
UNION ALL SELECT 'dim_vendors', 'view', count(*), NULL FROM dim_vendors
UNION ALL SELECT 'dim_locations', 'view', count(*), NULL FROM taxi_zone_lookup
UNION ALL SELECT 'fct_trips', 'view', count(*), NULL FROM fct_trips
UNION ALL SELECT 'fct_monthly_zone_revenue', 'view', count(*), NULL FROM monthly_zone_revenue
UNION ALL SELECT 'monthly_revenue_per_location', 'view', count(*), NULL FROM monthly_zone_revenue
