-- uses: file_columns, line_fields
SELECT file_id, header.column_no, header.source_name AS column_name,
       CASE count(text)
           WHEN 0 THEN 'string'
           WHEN count(as_whole) FILTER (NOT regexp_matches(text, '[.eE]')) THEN 'bigint'
           WHEN count(as_number) THEN 'double'
           WHEN count(as_time) THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type,
       count(text) AS filled_values
FROM file_columns AS header
LEFT JOIN line_fields USING (file_id, column_no)
WHERE header.file_format IN ('csv', 'csv.gz')
GROUP BY 1, 2, 3
