WITH waits AS (
    SELECT tenant, CAST(date_trunc('week', granted.lima) AS DATE) AS week_start,
           list_sort(list(epoch_ms(granted.utc) - epoch_ms(asked.utc))) AS sorted
    FROM order_documents
    JOIN date_texts AS granted ON granted.text = (doc ->> '$.cancellationData.CancellationDate')
    JOIN date_texts AS asked
        ON asked.text = (doc ->> '$.cancellationRequests[0].cancellationRequestDate')
    WHERE status = 'canceled' AND granted.utc >= asked.utc
    GROUP BY ALL
)
SELECT tenant, week_start,
       len(sorted) AS order_count,
       sorted[(order_count + 1) // 2] AS median_ms,
       sorted[(9 * order_count + 9) // 10] AS p90_ms,
       sorted[-1] AS max_ms,
       len(list_filter(sorted, lambda wait: wait > 86400000)) AS over_one_day
FROM waits
