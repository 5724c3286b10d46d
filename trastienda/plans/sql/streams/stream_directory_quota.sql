SELECT date_trunc('minute', fetched_at) - to_minutes(back) AS window_start,
       count(*) AS call_count,
       count(*) FILTER (http_status = 429) AS throttled_count,
       call_count / 10000 AS quota_used
FROM (SELECT *, unnest(range(10)) AS back FROM service_calls WHERE service = 'user')
GROUP BY window_start
