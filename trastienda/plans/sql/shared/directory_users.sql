-- Each snapshot's users, with '' and false for what is absent.
SELECT snapshot_date, entry_key AS user_id,
       coalesce(entry ->> 'displayName', '') AS display_name,
       coalesce(entry ->> 'userPrincipalName', '') AS user_principal_name,
       coalesce(entry ->> 'department', '') AS department,
       coalesce(entry ->> 'jobTitle', '') AS job_title,
       coalesce(CAST(entry ->> 'accountEnabled' AS BOOLEAN), false) AS account_enabled,
       lower(entry ->> 'userPrincipalName') AS principal_key,
       snapshot_date = (SELECT max(snapshot_date) FROM directory_pages) AS is_newest,
       page_id, place
FROM export_entries
WHERE page_kind = 'users'
