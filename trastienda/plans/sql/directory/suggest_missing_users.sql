-- DuckDB measures edits in bytes, so each character in use is first replaced by a one-byte one.
WITH missing AS (
    SELECT lower(requested) AS missing_key, count(*) AS request_count
    FROM audited_users
    WHERE estatus = 'No existe'
    GROUP BY ALL
), names AS (
    SELECT DISTINCT principal_key FROM directory_users WHERE is_newest
), alphabet AS (
    SELECT string_agg(letter, '' ORDER BY code) AS letters,
           string_agg(chr(CAST(code AS INT)), '' ORDER BY code) AS codes
    FROM (
        SELECT letter, row_number() OVER () AS code
        FROM (
            SELECT unnest(string_split(missing_key, '')) AS letter FROM missing
            UNION SELECT unnest(string_split(principal_key, '')) FROM names
        )
    )
), coded AS (
    SELECT text,
           translate(text, (SELECT letters FROM alphabet), (SELECT codes FROM alphabet)) AS code
    FROM (SELECT missing_key AS text FROM missing UNION SELECT principal_key FROM names)
)
SELECT DISTINCT ON (missing_key) missing_key, request_count, near.text AS suggestion,
       CAST(levenshtein(typed.code, near.code) AS INT) AS edit_distance
FROM missing
JOIN coded AS typed ON typed.text = missing_key
LEFT JOIN (SELECT * FROM coded JOIN names ON text = principal_key) AS near
    ON abs(len(typed.code) - len(near.code)) <= 2 AND levenshtein(typed.code, near.code) <= 2
ORDER BY edit_distance, suggestion
