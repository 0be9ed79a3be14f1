-- uses: month_manifest, audited_files
SELECT taxi_type, file_month,
       CASE WHEN bool_or(sound) THEN 'resolved' WHEN count(sound) > 0 THEN 'damaged' ELSE 'missing' END AS status,
       max(file_id) FILTER (priority = chosen) AS file_id,
       max(file_format) FILTER (priority = chosen) AS file_format,
       max(row_count) FILTER (priority = chosen) AS row_count,
       (count(sound) FILTER (chosen IS NULL OR priority < chosen))::INTEGER AS skipped_files
FROM (
    SELECT wanted.*, sound, row_count,
           min(wanted.priority) FILTER (sound) OVER (PARTITION BY wanted.taxi_type, wanted.file_month) AS chosen
    FROM month_manifest AS wanted
    LEFT JOIN audited_files USING (file_id)
)
GROUP BY taxi_type, file_month
