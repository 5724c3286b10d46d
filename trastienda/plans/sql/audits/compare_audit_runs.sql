WITH compared AS (
    SELECT *, list_sort(list_distinct(confirmed)) AS now,
           coalesce(lag(now) OVER in_time, []) AS earlier,
           lag(run_id) OVER in_time AS previous_run_id
    FROM audit_runs
    WINDOW in_time AS (PARTITION BY bucket_name, suite ORDER BY started_at, run_id)
)
SELECT bucket_name, suite, run_id, previous_run_id, CAST(len(now) AS INT) AS exposed_count,
       coalesce(array_to_string([id FOR id IN now IF id NOT IN earlier], ','), '') AS opened,
       coalesce(array_to_string([id FOR id IN earlier IF id NOT IN now], ','), '') AS closed,
       CASE WHEN previous_run_id IS NULL THEN 'first' WHEN opened <> '' THEN 'worse'
            WHEN closed <> '' THEN 'better' ELSE 'same' END AS verdict
FROM compared
