WITH catalogue AS (
    SELECT snapshot_date, entry_key AS role_id, entry FROM export_entries WHERE page_kind = 'roles'
), assigned AS (
    SELECT snapshot_date, role_id, min(role_name) AS smallest_name,
           count(DISTINCT user_id) FILTER (page_id IS NOT NULL) AS users
    FROM role_entries LEFT JOIN directory_users USING (snapshot_date, user_id)
    GROUP BY ALL
)
SELECT snapshot_date, role_id,
       if(entry IS NULL, smallest_name, coalesce(entry ->> 'displayName', '')) AS role_name,
       coalesce(entry ->> 'description', '') AS description,
       entry IS NOT NULL AS in_catalogue,
       coalesce(users, 0) AS holders
FROM catalogue FULL JOIN assigned USING (snapshot_date, role_id)
