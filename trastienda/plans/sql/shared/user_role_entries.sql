-- The role entries of directory users.
SELECT * FROM role_entries JOIN directory_users USING (snapshot_date, user_id)
