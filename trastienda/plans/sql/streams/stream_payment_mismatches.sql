SELECT company_code, order_id,
       if(o.status = 'canceled', 'canceled_but_charged', 'invoiced_unpaid') AS mismatch,
       o.response_id AS order_response_id, p.response_id AS payment_response_id,
       p.status AS payment_status
FROM order_documents AS o
JOIN tenant_settings USING (tenant)
JOIN payment_documents AS p USING (company_code, order_id)
WHERE o.status = if(p.status = 'APPROVED', 'canceled', 'invoiced')
