SELECT list_id,
       count(seq) AS request_count,
       count(*) FILTER (estatus = 'Existe') AS existing,
       count(*) FILTER (estatus = 'No existe') AS not_found,
       count(*) FILTER (estatus = 'Error') AS errors,
       count(*) FILTER (roles_error) AS role_errors,
       len(list_distinct(flatten(list(coalesce(role_names, []))))) AS distinct_roles
FROM (SELECT DISTINCT list_id FROM request_lines WHERE list_kind = 'users')
LEFT JOIN audited_users USING (list_id)
GROUP BY list_id
