-- Every field of the complete lines, read in each way in which it can be read.
-- uses: file_lines, file_columns
SELECT *,
       CASE WHEN regexp_full_match(text, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})? *')
                 AND trim(text) >= '0001'
            THEN TRY_CAST(trim(text) AS TIMESTAMP) END AS as_time,
       CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(text AS DOUBLE))
            THEN TRY_CAST(text AS DOUBLE) END AS as_number,
       CASE WHEN as_number = floor(as_number) THEN TRY_CAST(text AS BIGINT) END AS as_whole
FROM (
    SELECT line_id, file_id, nullif(field, '') AS text, column_no
    FROM (
        SELECT line_id, file_id, unnest(string_split(line_text, ',')) AS field,
               generate_subscripts(string_split(line_text, ','), 1) AS column_no
        FROM file_lines
        WHERE complete
    )
)
JOIN file_columns USING (file_id, column_no)
