-- uses: stage_trips
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'pickup_datetime_not_null' AS check_name, count(*) AS checked_rows,
           count(*) - count(pickup_datetime) AS violations
    FROM stage_trips
    UNION ALL
    SELECT 'non_negative_total_amount', count(*), count(*) FILTER (total_amount < 0) FROM stage_trips
)
