WITH islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY tenant, order_id ORDER BY fetched_at, response_id)
               AS nth,
           nth - row_number() OVER (
               PARTITION BY tenant, order_id, status ORDER BY fetched_at, response_id) AS island
    FROM order_calls
    WHERE doc IS NOT NULL
)
SELECT tenant, order_id,
       row_number() OVER in_time AS period_no,
       status AS order_status,
       min(fetched_at) AS valid_from,
       max(fetched_at) AS last_seen_at,
       lead(min(fetched_at)) OVER in_time AS valid_to,
       count(*) AS response_count
FROM islands
GROUP BY tenant, order_id, status, island
WINDOW in_time AS (PARTITION BY tenant, order_id ORDER BY min(nth))
