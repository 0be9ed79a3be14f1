-- The lines that a typed load accepts, with their values in maps by lower-case header name.
-- uses: line_fields, quarantine_bad_lines
SELECT line_id, file_id, taxi_type, file_month, file_format,
       map_from_entries(list((lower(source_name), text))) AS texts,
       map_from_entries(list((lower(source_name), as_whole))) AS wholes,
       map_from_entries(list((lower(source_name), as_number))) AS numbers,
       max(as_time) FILTER (declared = 'time' AND source_name ILIKE '%pickup%') AS pickup,
       max(as_time) FILTER (declared = 'time' AND source_name ILIKE '%dropoff%') AS dropoff
FROM line_fields
WHERE taxi_type IN ('yellow', 'green') AND line_id NOT IN (SELECT line_id FROM quarantine_bad_lines)
GROUP BY ALL
