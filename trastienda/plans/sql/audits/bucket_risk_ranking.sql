WITH buckets AS (
    SELECT bucket_name, run_id,
           'FSA-003' IN confirmed AS can_read,
           'FSA-004' IN confirmed AS can_write,
           'FSA-005' IN confirmed AS can_list,
           count(object_name) AS object_count,
           CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
    FROM (
        SELECT DISTINCT ON (bucket_name) * FROM audit_runs
        WHERE suite = 'FSA'
        ORDER BY started_at DESC, run_id DESC
    )
    LEFT JOIN (SELECT * FROM listed_objects WHERE is_newest) USING (bucket_name)
    GROUP BY ALL
)
SELECT bucket_name,
       row_number() OVER (
           ORDER BY can_read DESC, can_write DESC, can_list DESC, total_bytes DESC, bucket_name
       ) AS rank_no,
       * EXCLUDE (bucket_name)
FROM buckets
