WITH RECURSIVE reach(snapshot_date, source, target) AS (
    SELECT * FROM group_links
    UNION
    SELECT snapshot_date, source, object_id
    FROM reach JOIN group_links USING (snapshot_date)
    WHERE member_id = target
)
SELECT snapshot_date, there.source AS group_id, min(there.target) AS cycle_id,
       count(*) AS cycle_size
FROM reach AS there JOIN reach AS back USING (snapshot_date)
WHERE back.source = there.target AND back.target = there.source
GROUP BY ALL
