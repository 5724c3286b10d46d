WITH islands AS (
    SELECT *,
           coalesce(http_status = 429 OR http_status >= 500, true) AS fault,
           lead(fetched_at) OVER in_time AS next_at,
           row_number() OVER in_time AS nth
    FROM service_calls
    WINDOW in_time AS (PARTITION BY service, account ORDER BY fetched_at, response_id)
)
SELECT service, account,
       first(response_id ORDER BY nth) AS first_response_id,
       min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at,
       count(*) AS fault_count,
       count(DISTINCT call_key) AS keys_affected,
       last(next_at ORDER BY nth) AS recovered_at
FROM (
    SELECT *, nth - row_number() OVER (PARTITION BY service, account ORDER BY nth) AS island
    FROM islands
    WHERE fault
)
GROUP BY service, account, island
HAVING fault_count >= 3
