-- uses: audited_files, file_columns, line_fields
SELECT header.column_name,
       min(CASE WHEN header.taxi_type <> 'yellow' THEN 3 WHEN header.file_month < '2019-02-01' THEN 1 ELSE 2 END)
           AS first_batch,
       count(text) AS filled_rows,
       (SELECT sum(row_count)::BIGINT FROM audited_files WHERE sound) - count(text) AS null_rows
FROM file_columns AS header
LEFT JOIN line_fields USING (file_id, column_no)
WHERE file_id IN (SELECT file_id FROM audited_files WHERE sound)
GROUP BY 1
