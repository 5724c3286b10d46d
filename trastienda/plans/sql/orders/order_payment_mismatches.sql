WITH known_orders AS (
    SELECT company_code, order_id, status, response_id,
           lower(doc ->> '$.paymentData.transactions[0].payments[0].paymentSystemName') AS method
    FROM order_documents JOIN tenant_settings USING (tenant)
)
SELECT company_code, order_id, tenant,
       CASE WHEN o.response_id IS NULL THEN 'orphan_payment'
            WHEN o.status = 'canceled' AND p.status = 'APPROVED' THEN 'canceled_but_charged'
            WHEN o.status = 'invoiced' AND p.response_id IS NOT NULL
                AND p.status IS DISTINCT FROM 'APPROVED' THEN 'invoiced_unpaid'
            WHEN o.status = 'invoiced' AND p.response_id IS NULL
                AND coalesce(method, '') NOT IN ('safetypay', 'lotérica') THEN 'no_payment'
       END AS mismatch,
       o.status AS order_status,
       p.status AS payment_status
FROM known_orders AS o
FULL JOIN payment_documents AS p USING (company_code, order_id)
LEFT JOIN tenant_settings USING (company_code)
WHERE mismatch IS NOT NULL
