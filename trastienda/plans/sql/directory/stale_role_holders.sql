SELECT DISTINCT snapshot_date, user_id AS member_id, role_name,
       CASE WHEN NOT account_enabled THEN 'disabled'
            WHEN account_enabled IS NULL AND user_id NOT IN (SELECT object_id FROM group_links)
                THEN 'unknown_member' END AS reason,
       (
           SELECT max(earlier.snapshot_date) FROM directory_users AS earlier
           WHERE earlier.user_id = held.user_id AND earlier.account_enabled
             AND earlier.snapshot_date < held.snapshot_date
       ) AS last_enabled_on
FROM role_entries AS held
LEFT JOIN directory_users USING (snapshot_date, user_id)
WHERE snapshot_date IN (SELECT snapshot_date FROM directory_pages) AND reason IS NOT NULL
