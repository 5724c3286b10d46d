WITH page_counts AS (
    SELECT bucket_name, listed_on, count(DISTINCT page_id) AS page_count,
           count(DISTINCT page_id) FILTER (doc IS NULL) AS unreadable_pages
    FROM object_listings
    LEFT JOIN readable_bodies ON kind = 'listing' AND id = page_id
    GROUP BY ALL
), contents AS (
    SELECT *, if(contains(object_name, '/'), split_part(object_name, '/', 1), NULL) AS folder
    FROM listed_objects
)
SELECT bucket_name, listed_on, page_count, unreadable_pages,
       count(object_name) AS object_count,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes,
       count(DISTINCT folder) AS folder_count,
       coalesce(string_agg(DISTINCT folder, '/' ORDER BY folder) || '/', '') AS folders
FROM page_counts LEFT JOIN contents USING (bucket_name, listed_on)
GROUP BY ALL
