SELECT DISTINCT snapshot_date, user_id, role_name, department,
       holders AS department_holders, department_users
FROM user_role_entries
JOIN department_holders USING (snapshot_date, role_name, department)
WHERE holders * 20 <= department_users
