SELECT seq, list_id, tenant, order_id, creation_date, order_status, payment_system_name,
       payment_status, success, error_prefix
FROM order_report
