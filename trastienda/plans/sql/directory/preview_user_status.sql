SELECT seq, usuario, if(estatus = 'Existe', total_roles || ' roles', estatus) AS result
FROM audited_users
ORDER BY seq
LIMIT 10
