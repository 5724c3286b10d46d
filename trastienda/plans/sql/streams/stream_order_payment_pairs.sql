SELECT DISTINCT o.response_id AS order_response_id, p.response_id AS payment_response_id,
       tenant, o.order_id, p.http_status AS payment_http_status,
       (epoch_us(p.fetched_at) - epoch_us(o.fetched_at)) // 1000 AS gap_ms
FROM order_responses AS o
JOIN tenant_settings USING (tenant)
LEFT JOIN payment_responses AS p
    ON p.company_code = tenant_settings.company_code AND p.order_id = o.order_id
    AND p.fetched_at BETWEEN o.fetched_at AND o.fetched_at + INTERVAL 10 MINUTES
WHERE o.http_status // 100 = 2
