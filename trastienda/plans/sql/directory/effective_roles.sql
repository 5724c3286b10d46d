-- A breadth-first search from every user, which never visits a group twice.
WITH RECURSIVE links AS (
    SELECT * FROM group_links
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM directory_pages)
), reached(snapshot_date, start_id, holder, hops) USING KEY (start_id, holder) AS (
    SELECT snapshot_date, user_id, user_id, 0 FROM directory_users WHERE is_newest
    UNION ALL
    SELECT DISTINCT links.snapshot_date, start_id, object_id, hops + 1
    FROM reached JOIN links ON member_id = holder
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.reached AS seen
        WHERE seen.start_id = reached.start_id AND seen.holder = object_id
    )
)
SELECT DISTINCT ON (start_id, role_name) start_id AS user_id, role_name, hops,
       if(hops = 0, 'Direct', 'Group') AS assignment_type,
       if(hops = 0, NULL, holder) AS assigned_through
FROM reached
JOIN role_entries
    ON role_entries.user_id = holder AND role_entries.snapshot_date = reached.snapshot_date
ORDER BY hops, holder
