-- uses: exact_trips
SELECT service_type, vendor_id, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       count(*) AS checked_trips, count(*) FILTER (abs(difference) >= 0.01) AS mismatched_trips,
       coalesce(sum(difference) FILTER (abs(difference) >= 0.01), 0) AS net_difference
FROM (
    SELECT *, total_amount - coalesce(list_sum([fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
                                                improvement_surcharge, congestion_surcharge]), 0) AS difference
    FROM exact_trips
    WHERE total_amount IS NOT NULL
)
GROUP BY ALL
