SELECT DISTINCT ON (seq) seq, requested,
       if(user_id IS NULL, 'none', if(lower(user_id) = lower(requested), 'id', 'principal'))
           AS matched_by,
       user_id, account_enabled
FROM user_requests
LEFT JOIN (SELECT *, lower(user_id) AS id_key FROM directory_users WHERE is_newest)
    ON lower(requested) IN (id_key, principal_key)
ORDER BY matched_by = 'id' DESC, user_id
