SELECT snapshot_date, user_id,
       row_number() OVER (PARTITION BY snapshot_date, user_id ORDER BY entry_id) AS role_no,
       role_id, role_name, coalesce(description, '') AS role_description,
       'Direct' AS assignment_type
FROM user_role_entries
