-- Each order's last good response.
SELECT DISTINCT ON (tenant, order_id) *
FROM order_calls
WHERE doc IS NOT NULL
ORDER BY fetched_at DESC, response_id DESC
