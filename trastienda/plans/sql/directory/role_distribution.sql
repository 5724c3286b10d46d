SELECT snapshot_date, role_name, count(*) AS entry_count FROM user_role_entries GROUP BY ALL
