-- The calls to all three services, each once.
SELECT 'order' AS service, tenant AS account, order_id AS call_key,
       response_id, http_status, elapsed_ms, fetched_at
FROM order_responses
UNION
SELECT 'payment', company_code, order_id, response_id, http_status, elapsed_ms, fetched_at
FROM payment_responses
UNION
SELECT 'user', '', lookup_key, response_id, http_status, elapsed_ms, fetched_at
FROM user_responses
