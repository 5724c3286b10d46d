-- The first entry of each ID on the readable pages of each snapshot and kind.
SELECT DISTINCT ON (snapshot_date, page_kind, entry_key) *, entry ->> 'id' AS entry_key
FROM (
    SELECT snapshot_date, page_kind, page_id,
           generate_subscripts(doc -> '$.value[*]', 1) AS place,
           unnest(doc -> '$.value[*]') AS entry
    FROM directory_pages
    JOIN readable_bodies ON kind = page_kind AND id = page_id
)
WHERE entry_key IS NOT NULL
ORDER BY page_id, place
