SELECT snapshot_date, department, count(*) AS user_count,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY count(*) DESC, department) AS rank_no
FROM directory_users
WHERE department <> ''
GROUP BY snapshot_date, department
