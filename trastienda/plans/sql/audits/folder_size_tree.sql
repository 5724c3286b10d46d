WITH beginnings AS (
    SELECT bucket_name, object_name, bytes, unnest(range(len(object_name) + 1)) AS cut
    FROM listed_objects
    WHERE is_newest
)
SELECT bucket_name, left(object_name, cut) AS folder_path,
       CAST(len(folder_path) - len(replace(folder_path, '/', '')) AS INT) AS depth,
       count(*) AS object_count,
       count(*) FILTER (NOT contains(substr(object_name, cut + 1), '/')) AS direct_objects,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM beginnings
WHERE cut = 0 OR object_name[cut] = '/'
GROUP BY bucket_name, folder_path
