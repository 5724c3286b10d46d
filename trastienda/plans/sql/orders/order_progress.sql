WITH RECURSIVE running AS (
    SELECT list_id,
           row_number() OVER earlier AS request_no,
           count(*) OVER (PARTITION BY list_id) AS total_orders,
           CAST(100 * request_no // total_orders AS INT) AS progress_pct,
           count(*) FILTER (success) OVER earlier AS successful_before,
           count(*) FILTER (NOT success) OVER earlier AS failed_before
    FROM order_report
    WINDOW earlier AS (
        PARTITION BY list_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), checkpoints(list_id, request_no, reached) AS (
    SELECT DISTINCT list_id, CAST(0 AS BIGINT), 0 FROM running
    UNION ALL
    SELECT list_id, min(running.request_no), min(progress_pct)
    FROM checkpoints JOIN running USING (list_id)
    WHERE progress_pct >= reached + 10
    GROUP BY list_id
)
SELECT * FROM running SEMI JOIN checkpoints USING (list_id, request_no)
