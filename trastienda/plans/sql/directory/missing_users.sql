SELECT seq, list_id, requested FROM audited_users WHERE estatus = 'No existe'
