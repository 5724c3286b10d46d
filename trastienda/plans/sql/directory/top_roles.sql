SELECT snapshot_date,
       CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY count(*) DESC, role_name) AS INT)
           AS rank_no,
       role_name, count(*) AS entry_count
FROM user_role_entries
GROUP BY snapshot_date, role_name
QUALIFY rank_no <= 10
