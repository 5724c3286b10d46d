WITH decided AS (
    SELECT *, row_number() OVER in_time AS nth, lead(observed_at) OVER in_time AS next_at,
           count(*) FILTER (status = 'FAILED') OVER in_time AS closings
    FROM findings
    WHERE status IN ('SUCCESS', 'FAILED')
    WINDOW in_time AS (PARTITION BY bucket_name, test_id ORDER BY observed_at, observation_id)
)
SELECT bucket_name, test_id,
       row_number() OVER (PARTITION BY bucket_name, test_id ORDER BY closings) AS period_no,
       min(observed_at) AS opened_at,
       max(observed_at) AS last_confirmed_at,
       last(next_at ORDER BY nth) AS closed_at,
       count(*) AS confirmations,
       (epoch_us(closed_at) - epoch_us(opened_at)) // 1000000 AS open_seconds
FROM decided
WHERE status = 'SUCCESS'
GROUP BY bucket_name, test_id, closings
