WITH access AS (
    SELECT user_id, object_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM (
        SELECT snapshot_date, user_id, role_id AS object_id FROM role_entries
        UNION SELECT * FROM group_links
    )
    JOIN directory_users USING (snapshot_date, user_id)
    WHERE is_newest
    QUALIFY size >= 4
)
SELECT one.user_id AS first_user_id, other.user_id AS second_user_id,
       CAST(count(*) AS INT) AS shared_count,
       count(*) / (one.size + other.size - count(*)) AS similarity
FROM access AS one JOIN access AS other USING (object_id)
WHERE one.user_id < other.user_id
GROUP BY one.user_id, other.user_id, one.size, other.size
HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
