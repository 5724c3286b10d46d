WITH steps AS (
    SELECT *, lag(listed_on) OVER (PARTITION BY bucket_name ORDER BY listed_on) AS previous_on
    FROM (SELECT DISTINCT bucket_name, listed_on FROM object_listings)
    QUALIFY previous_on IS NOT NULL
), earlier AS (
    SELECT steps.*, object_name, bytes, entry ->> 'generation' AS generation
    FROM steps JOIN listed_objects USING (bucket_name)
    WHERE listed_objects.listed_on = previous_on
), later AS (
    SELECT steps.*, object_name, bytes, entry ->> 'generation' AS generation
    FROM steps JOIN listed_objects USING (bucket_name, listed_on)
)
SELECT bucket_name, listed_on, object_name, previous_on,
       CASE WHEN earlier.bytes IS NULL THEN 'added' WHEN later.bytes IS NULL THEN 'removed'
            WHEN earlier.generation <> later.generation THEN 'overwritten' END AS change_kind,
       earlier.bytes AS bytes_before, later.bytes AS bytes_after
FROM earlier FULL JOIN later USING (bucket_name, listed_on, previous_on, object_name)
WHERE change_kind IS NOT NULL
