-- The distinct links from a member to a group.
SELECT DISTINCT snapshot_date, member_id, object_id
FROM memberships
WHERE object_type = 'group' AND object_id IS NOT NULL
