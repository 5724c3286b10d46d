-- Each user request with its status and the list of its role names.
WITH answers AS (
    SELECT DISTINCT ON (lookup_key) *, doc ->> 'id' AS user_id
    FROM user_responses
    LEFT JOIN readable_bodies ON kind = 'user' AND id = response_id AND http_status // 100 = 2
    ORDER BY fetched_at DESC, response_id DESC
), role_lists AS (
    SELECT user_id, list(role_name ORDER BY entry_id) AS names
    FROM role_entries
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM memberships)
    GROUP BY user_id
)
SELECT seq, list_id, requested,
       if(user_id IS NULL, requested, coalesce(doc ->> 'userPrincipalName', '')) AS usuario,
       CASE WHEN user_id IS NOT NULL THEN 'Existe'
            WHEN http_status = 404 OR contains(error_text, 'does not exist')
                OR contains(error_text, 'ResourceNotFound') THEN 'No existe'
            ELSE 'Error' END AS estatus,
       user_id,
       coalesce(len(names), 0) AS total_roles,
       coalesce(names, []) AS role_names,
       EXISTS (
           SELECT 1 FROM memberships
           WHERE member_id = user_id AND memberships.error_text IS NOT NULL
             AND snapshot_date = (SELECT max(snapshot_date) FROM memberships)
       ) AS roles_error
FROM user_requests
LEFT JOIN answers ON lookup_key = requested
LEFT JOIN role_lists USING (user_id)
