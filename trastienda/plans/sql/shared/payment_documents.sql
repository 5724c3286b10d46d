-- Each payment's last good response.
SELECT DISTINCT ON (company_code, order_id) *
FROM payment_calls
WHERE doc IS NOT NULL
ORDER BY fetched_at DESC, response_id DESC
