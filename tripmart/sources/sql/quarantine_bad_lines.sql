-- uses: file_lines, line_fields
SELECT line_id, file_id, CASE WHEN complete THEN 'bad_value' ELSE 'field_count' END AS reason, bad_column, line_text
FROM file_lines
LEFT JOIN (
    SELECT line_id, arg_min(source_name, column_no) AS bad_column
    FROM line_fields
    WHERE text IS NOT NULL AND CASE declared
        WHEN 'time' THEN as_time IS NULL WHEN 'whole' THEN as_whole IS NULL WHEN 'number' THEN as_number IS NULL
    END
    GROUP BY line_id
) USING (line_id)
WHERE taxi_type IN ('yellow', 'green') AND (NOT complete OR bad_column IS NOT NULL)
