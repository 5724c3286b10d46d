WITH snapshots AS (
    SELECT snapshot_date, row_number() OVER in_time AS nth,
           lead(snapshot_date) OVER in_time AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM directory_users)
    WINDOW in_time AS (ORDER BY snapshot_date)
), series AS (
    SELECT user_id, min(snapshot_date) AS valid_from, last(next_date ORDER BY nth) AS valid_to,
           user_principal_name, department, job_title, account_enabled
    FROM (
        SELECT *, nth - row_number() OVER (
            PARTITION BY user_id, user_principal_name, department, job_title, account_enabled
            ORDER BY nth) AS island
        FROM directory_users JOIN snapshots USING (snapshot_date)
    )
    GROUP BY user_id, user_principal_name, department, job_title, account_enabled, island
)
SELECT series.*,
       if(valid_to IS NULL, NULL, if(later.user_id IS NULL, 'left', 'changed')) AS end_reason
FROM series
LEFT JOIN directory_users AS later ON later.user_id = series.user_id AND snapshot_date = valid_to
