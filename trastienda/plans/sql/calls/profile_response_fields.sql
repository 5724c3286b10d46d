WITH RECURSIVE answers AS (
    SELECT DISTINCT service, response_id, fetched_at, TRY_CAST(body AS JSON) AS doc
    FROM (
        SELECT 'order' AS service, response_id, fetched_at, http_status, body FROM order_responses
        UNION ALL
        SELECT 'payment', response_id, fetched_at, http_status, body FROM payment_responses
        UNION ALL
        SELECT 'user', response_id, fetched_at, http_status, body FROM user_responses
    )
    WHERE http_status // 100 = 2
), nodes(service, response_id, fetched_at, field_path, doc) AS (
    SELECT service, response_id, fetched_at, '$', doc FROM answers WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT service, response_id, fetched_at,
           field_path || if(json_type(doc) = 'OBJECT', '.' || child.key, '[]'), child.value
    FROM nodes, (SELECT key, arg_max(value, id) AS value FROM json_each(doc) GROUP BY key) AS child
    WHERE json_type(doc) IN ('OBJECT', 'ARRAY')
)
SELECT service, field_path,
       CASE WHEN json_type(doc) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(doc))
            WHEN json_type(doc) = 'VARCHAR' THEN 'string'
            ELSE 'number' END AS json_type,
       count(*) AS value_count,
       count(DISTINCT response_id) AS response_count,
       min(fetched_at) AS first_seen_at,
       max(fetched_at) AS last_seen_at
FROM nodes
GROUP BY ALL
