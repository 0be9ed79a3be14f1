-- The non-blank lines of listed files, with whether each has as many fields as its header.
SELECT *, len(string_split(line_text, ',')) = len(string_split(header_line, ',')) AS complete
FROM landed_lines
JOIN landed_files USING (file_id)
WHERE trim(line_text, ' ') <> ''
