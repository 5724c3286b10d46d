SELECT snapshot_date, role_name, user_id,
       row_number() OVER (PARTITION BY snapshot_date, role_name ORDER BY page_id, place)
           AS member_no,
       display_name, count(*) AS entry_count
FROM user_role_entries
GROUP BY snapshot_date, role_name, user_id, display_name, page_id, place
