-- uses: file_lines
SELECT landed_files.*, list_position(['csv.gz', 'csv', 'parquet'], landed_files.file_format) AS priority,
       count(line_id) AS row_count, count(*) FILTER (NOT complete) = 0 AS sound
FROM landed_files
LEFT JOIN file_lines USING (file_id)
GROUP BY ALL
