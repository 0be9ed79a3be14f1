SELECT table_name, column_name, count(*) FILTER (present) AS row_count,
       count(*) FILTER (present AND text IS NULL) AS null_count,
       count(DISTINCT CASE WHEN number = 0 THEN '0' WHEN isnan(number) THEN 'nan' ELSE text END) AS distinct_count,
       min(number) FILTER (isfinite(number)) AS min_value, max(number) FILTER (isfinite(number)) AS max_value,
       avg(number) FILTER (isfinite(number)) AS mean_value
FROM (
    SELECT *, CASE WHEN NOT regexp_matches(column_name, 'datetime|flag') THEN text::DOUBLE END AS number
    FROM (
        -- The row that is not present gives a table without rows its columns.
        SELECT 'yellow_tripdata' AS table_name, *
        FROM (
            SELECT true AS present, COLUMNS(*)::VARCHAR FROM yellow_tripdata
            UNION ALL BY NAME SELECT false AS present
        )
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (present))))
        UNION ALL
        SELECT 'green_tripdata', *
        FROM (
            SELECT true AS present, COLUMNS(*)::VARCHAR FROM green_tripdata
            UNION ALL BY NAME SELECT false AS present
        )
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (present))))
    )
)
GROUP BY table_name, column_name
