SELECT snapshot_date,
       count(DISTINCT user_id) AS total_users,
       count(DISTINCT user_id) FILTER (account_enabled) AS active_users,
       total_users - active_users AS inactive_users,
       count(DISTINCT user_id) FILTER (role_name IS NOT NULL) AS users_with_roles,
       count(DISTINCT role_name) AS total_roles
FROM (SELECT DISTINCT snapshot_date FROM directory_pages)
LEFT JOIN directory_users USING (snapshot_date)
LEFT JOIN role_entries USING (snapshot_date, user_id)
GROUP BY snapshot_date
