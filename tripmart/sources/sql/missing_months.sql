-- uses: resolve_sources
SELECT taxi_type, file_month, status, skipped_files FROM resolve_sources WHERE file_id IS NULL
