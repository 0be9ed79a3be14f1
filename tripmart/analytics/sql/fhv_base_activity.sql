-- uses: base_dispatches
SELECT base_num, date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(*) AS trip_count,
       count(DISTINCT pickup_datetime::DATE) AS active_days, count(*) FILTER (sr_flag >= 1) AS shared_trips,
       count(*) FILTER (affiliated_base <> base_num) AS borrowed_trips,
       count(DISTINCT affiliated_base) FILTER (affiliated_base <> base_num) AS partner_bases
FROM base_dispatches
WHERE base_num IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY ALL
