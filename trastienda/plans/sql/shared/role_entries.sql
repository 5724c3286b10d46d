-- The memberships that give a member a directory role.
SELECT snapshot_date, member_id AS user_id, entry_id, object_id AS role_id,
       display_name AS role_name, description
FROM memberships
WHERE object_type = 'directoryRole' AND object_id IS NOT NULL AND display_name IS NOT NULL
