SELECT coalesce(company_code, 'unknown') AS company_code, partition_date,
       count(*) AS row_count, count(DISTINCT internal_code) AS sale_count
FROM sales_view_a
LEFT JOIN tenant_settings ON tenant = sell_tenant_id
WHERE transaction_type = 'VENTA'
GROUP BY ALL
