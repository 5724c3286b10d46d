SELECT DISTINCT ON (seq) seq, asked.tenant, asked.order_id,
       known.response_id AS then_response_id,
       known.fetched_at AS then_fetched_at,
       known.status AS status_then,
       latest.status AS status_now,
       known.status IS DISTINCT FROM latest.status AS changed
FROM order_requests AS asked
LEFT JOIN order_documents AS latest USING (tenant, order_id)
LEFT JOIN order_calls AS known
    ON known.tenant = asked.tenant AND known.order_id = asked.order_id
    AND known.doc IS NOT NULL AND known.fetched_at <= received_at
ORDER BY known.fetched_at DESC, known.response_id DESC
