-- uses: clean_trips
SELECT *
FROM clean_trips
QUALIFY extracted_at >= '2022-05-01' OR max(extracted_at) OVER (PARTITION BY _source_url) < '2022-05-01'
