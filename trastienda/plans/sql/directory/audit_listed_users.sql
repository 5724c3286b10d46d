SELECT * REPLACE (coalesce(array_to_string(role_names, '; '), '') AS role_names) FROM audited_users
