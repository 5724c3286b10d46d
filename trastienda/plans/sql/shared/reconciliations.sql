-- The reconciliation twice: attempt 1 sees the responses before 2025-05-05, attempt 2 sees all.
WITH attempts(attempt, cutoff) AS (
    VALUES (1, TIMESTAMP '2025-05-05'), (2, TIMESTAMP 'infinity')
), last_orders AS (
    SELECT DISTINCT ON (attempt, tenant, order_id) *
    FROM flat_orders JOIN attempts ON fetched_at < cutoff
    ORDER BY fetched_at DESC, response_id DESC
), last_payments AS (
    SELECT DISTINCT ON (attempt, company_code, order_id) *
    FROM flat_payments JOIN attempts ON fetched_at < cutoff
    ORDER BY fetched_at DESC, response_id DESC
), with_orders AS (
    SELECT *, outcome = 'ok'
        AND coalesce(lower(payment_system_name), '') NOT IN ('safetypay', 'lotérica') AS asks
    FROM (SELECT *, unnest([1, 2]) AS attempt FROM order_requests)
    LEFT JOIN last_orders USING (attempt, tenant, order_id)
)
SELECT o.attempt, seq, list_id, tenant, o.order_id, hostname, creation_date, cancellation_date,
       cancellation_request_date, payment_id, payment_system, payment_system_name, order_status,
       order_status_description, order_is_completed, payment_date, payment_status, payment_method,
       card_issuer, card_brand, purchase_type, trx_type, trx_status, trx_response, message,
       coalesce(o.outcome = 'ok' AND (NOT asks OR p.outcome = 'ok'), false) AS success,
       CASE WHEN success THEN NULL
            WHEN o.outcome = 'ok' THEN 'Error Payment API: '
            WHEN o.outcome = 'null_element' THEN 'Error inesperado: '
            ELSE 'Error VTEX API: ' END AS error_prefix,
       error_prefix || CASE if(asks, p.outcome, o.outcome)
            WHEN 'unreadable' THEN 'unreadable body'
            WHEN 'null_element' THEN 'null where an entry was expected'
            WHEN 'lookup_error'
                THEN coalesce('HTTP ' || if(asks, paid.http_status, asked.http_status), 'no answer')
            ELSE 'no response recorded' END AS error_message
FROM with_orders AS o
LEFT JOIN last_payments AS p
    ON asks AND p.attempt = o.attempt AND p.company_code = o.company_code
    AND p.order_id = o.order_id
LEFT JOIN (SELECT response_id, http_status FROM order_calls) AS asked
    ON asked.response_id = o.response_id
LEFT JOIN payment_calls AS paid ON paid.response_id = p.response_id
