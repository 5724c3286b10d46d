-- The request lines, with their trimmed text as request; null if blank.
SELECT *, nullif(regexp_replace(line_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS request
FROM request_lines
