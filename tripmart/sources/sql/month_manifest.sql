SELECT taxi_type, file_month, file_format, priority,
       taxi_type || '_tripdata_' || strftime(file_month, '%Y-%m.') || file_format AS file_name,
       'taxi_data/' || taxi_type || strftime(file_month, '/%Y/%m.csv') AS landing_path, file_id
FROM (
    SELECT *, unnest(['csv.gz', 'csv', 'parquet']) AS file_format, unnest([1, 2, 3]) AS priority
    FROM (
        SELECT unnest(['yellow', 'green']) AS taxi_type, first_day::DATE AS file_month
        FROM generate_series(DATE '2019-01-01', DATE '2021-04-01', INTERVAL 1 MONTH) AS months (first_day)
    )
)
LEFT JOIN landed_files USING (taxi_type, file_month, file_format)
