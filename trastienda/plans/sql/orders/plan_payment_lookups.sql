SELECT company_code, order_id,
       '/' || company_code || '/' || order_id || '/detail' AS lookup_path,
       count(*) AS request_count,
       NOT success AS needs_fetch
FROM order_report
JOIN tenant_settings USING (tenant)
WHERE (success OR error_prefix = 'Error Payment API: ')
  AND coalesce(lower(payment_system_name), '') NOT IN ('safetypay', 'lotérica')
GROUP BY ALL
