SELECT tenant, order_id, first_fetched_at, last_response_id, last_http_status,
       response_id AS good_response_id,
       fetched_at AS good_fetched_at,
       status AS order_status,
       CAST(doc ->> 'isCompleted' AS BOOLEAN) AS order_is_completed
FROM (
    SELECT tenant, order_id, min(fetched_at) AS first_fetched_at,
           last(response_id ORDER BY fetched_at, response_id) AS last_response_id,
           last(http_status ORDER BY fetched_at, response_id) AS last_http_status
    FROM order_responses
    GROUP BY tenant, order_id
)
LEFT JOIN order_documents USING (tenant, order_id)
