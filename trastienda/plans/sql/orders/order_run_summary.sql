SELECT list_id,
       count(seq) AS total_orders,
       count(*) FILTER (success) AS successful,
       count(*) FILTER (NOT success) AS failed,
       CAST(100 * successful // greatest(total_orders, 1) AS INT) AS success_pct,
       CAST(100 * failed // greatest(total_orders, 1) AS INT) AS failed_pct,
       count(*) FILTER (error_prefix = 'Error VTEX API: ') AS order_errors,
       count(*) FILTER (error_prefix = 'Error inesperado: ') AS unexpected_errors,
       count(*) FILTER (error_prefix = 'Error Payment API: ') AS payment_errors
FROM (SELECT DISTINCT list_id FROM request_lines WHERE list_kind = 'orders')
LEFT JOIN order_report USING (list_id)
GROUP BY list_id
