-- What each table holds after each run, as the staged trips behind it.
-- uses: staged_before_cutoff, stage_trips
SELECT run_no, table_name, taxi_type, pickup_datetime::DATE AS trip_date,
       CASE table_name WHEN 'staging' THEN count(*) ELSE count(DISTINCT coalesce(payment_type::VARCHAR, '')) END
           AS row_count,
       count(*) AS trip_count, sum(passenger_count)::BIGINT AS total_passengers, built_in_run
FROM (
    SELECT 1 AS run_no, 'report' AS table_name, 0 AS built_in_run, * FROM staged_before_cutoff
    UNION ALL
    SELECT unnest([1, 2, 2]), unnest(['staging', 'staging', 'report']), unnest([1, 1, 2]), * FROM stage_trips
    WHERE pickup_datetime >= '2022-02-01' AND pickup_datetime < '2022-06-01'
    UNION ALL
    SELECT 3, unnest(['staging', 'report']), 3, * FROM stage_trips
    WHERE pickup_datetime >= '2022-01-01' AND pickup_datetime < '2022-02-01'
)
GROUP BY run_no, table_name, taxi_type, trip_date, built_in_run
