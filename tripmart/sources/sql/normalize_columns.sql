-- uses: file_columns
SELECT taxi_type, source_name, column_name, count(DISTINCT file_id) AS file_count,
       min(file_month) AS first_month, max(file_month) AS last_month
FROM file_columns
GROUP BY ALL
