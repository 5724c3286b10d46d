-- The objects of every listing, numbered in listing order.
WITH entries AS (
    SELECT bucket_name, listed_on, page_id,
           generate_subscripts(doc -> '$.items[*]', 1) AS place,
           unnest(doc -> '$.items[*]') AS entry
    FROM object_listings
    JOIN readable_bodies ON kind = 'listing' AND id = page_id
), firsts AS (
    SELECT DISTINCT ON (bucket_name, listed_on, object_name) *, entry ->> 'name' AS object_name
    FROM entries
    WHERE object_name IS NOT NULL
    ORDER BY page_id, place
)
SELECT *,
       row_number() OVER (PARTITION BY bucket_name, listed_on ORDER BY page_id, place) AS object_no,
       if(regexp_full_match(entry ->> 'size', '[0-9]{1,15}'), CAST(entry ->> 'size' AS BIGINT), 0)
           AS bytes,
       listed_on = (
           SELECT max(listed_on) FROM object_listings WHERE bucket_name = firsts.bucket_name
       ) AS is_newest
FROM firsts
