SELECT snapshot_date, role_name,
       row_number() OVER (
           PARTITION BY snapshot_date ORDER BY count(DISTINCT user_id) DESC, role_name) AS rank_no,
       first(coalesce(description, '') ORDER BY page_id, place, entry_id) AS role_description,
       count(DISTINCT user_id) AS total_assignments,
       total_assignments AS direct_assignments,
       CAST(0 AS BIGINT) AS group_assignments,
       count(DISTINCT department) FILTER (department <> '') AS department_count
FROM user_role_entries
GROUP BY snapshot_date, role_name
