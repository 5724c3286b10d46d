SELECT snapshot_date, user_id, display_name, user_principal_name, department, job_title,
       account_enabled,
       coalesce(string_agg(role_name, '; ' ORDER BY entry_id), '') AS assigned_roles,
       count(role_name) AS role_count,
       failed IS NOT NULL AS roles_error
FROM directory_users
LEFT JOIN role_entries USING (snapshot_date, user_id)
LEFT JOIN (
    SELECT DISTINCT snapshot_date, member_id AS user_id, true AS failed
    FROM memberships
    WHERE error_text IS NOT NULL
) USING (snapshot_date, user_id)
GROUP BY ALL
