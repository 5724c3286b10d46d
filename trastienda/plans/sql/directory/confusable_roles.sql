SELECT snapshot_date, lower(replace(role_column, '_', '')) AS common_name, role_id, role_name,
       count(DISTINCT user_id) AS members, role_column
FROM (SELECT *, regexp_replace(role_name, '[ .]', '_', 'g') AS role_column FROM role_entries)
GROUP BY snapshot_date, role_id, role_name, role_column
QUALIFY count(DISTINCT role_id) OVER (PARTITION BY snapshot_date, common_name) > 1
