-- The holders of each role in each department, beside the department's size.
SELECT snapshot_date, role_name, department, count(DISTINCT user_id) AS holders, department_users
FROM (
    SELECT *, count(*) OVER (PARTITION BY snapshot_date, department) AS department_users
    FROM directory_users
    WHERE department <> ''
)
JOIN role_entries USING (snapshot_date, user_id)
GROUP BY ALL
