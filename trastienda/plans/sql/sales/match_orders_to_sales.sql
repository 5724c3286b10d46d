SELECT tenant, order_id, status AS order_status,
       count(internal_code) AS sale_count,
       coalesce(sum(amount), 0) AS amount,
       CASE WHEN response_id IS NULL THEN 'no_order'
            WHEN sale_count > 1 THEN 'booked_twice'
            WHEN status = 'canceled' AND sale_count = 1 THEN 'canceled_but_sold'
            WHEN status = 'invoiced' AND sale_count = 0 THEN 'not_booked'
            ELSE 'ok' END AS verdict
FROM (SELECT * FROM order_documents WHERE tenant IN (SELECT sell_tenant_id FROM sales_rows))
FULL JOIN (
    SELECT sell_tenant_id AS tenant, order_id, internal_code, amount
    FROM whole_sales
    WHERE is_live AND sell_tenant_id IS NOT NULL AND order_id IS NOT NULL
) USING (tenant, order_id)
GROUP BY tenant, order_id, status, response_id
