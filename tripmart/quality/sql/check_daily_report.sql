-- uses: daily_trips_report
SELECT check_name, checked_rows, violations, violations = 0 AS passed
FROM (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (trip_count <= 0) AS trip_count_positive,
           count(CASE WHEN COLUMNS('^((?:total|avg)_.*)$') < -0.000001 THEN 1 END) AS '\1_non_negative',
           count(*) FILTER (copies > 1 OR trip_date IS NULL OR taxi_type IS NULL) AS primary_key
    FROM (
        SELECT *, count(*) OVER (PARTITION BY trip_date, taxi_type, payment_type_name) AS copies
        FROM daily_trips_report
    )
)
UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE (checked_rows))))
