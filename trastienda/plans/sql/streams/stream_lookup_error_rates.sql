SELECT service, date_trunc('hour', fetched_at) AS hour_start,
       count(*) AS call_count,
       count(*) FILTER (http_status = 404) AS not_found_count,
       count(*) FILTER (coalesce(http_status = 429 OR http_status >= 500, true)) AS fault_count,
       fault_count / call_count AS fault_rate,
       max(elapsed_ms) AS max_elapsed_ms
FROM service_calls
GROUP BY service, hour_start
