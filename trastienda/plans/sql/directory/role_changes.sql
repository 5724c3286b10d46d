WITH steps AS (
    SELECT snapshot_date AS later, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT snapshot_date FROM memberships)
    QUALIFY earlier IS NOT NULL
)
SELECT later AS snapshot_date, user_id AS member_id, role_name, earlier AS previous_date,
       if(min(held.snapshot_date) = later, 'granted', 'revoked') AS change_kind
FROM role_entries AS held
JOIN steps ON held.snapshot_date IN (earlier, later)
WHERE NOT EXISTS (
    SELECT 1 FROM memberships AS failed
    WHERE failed.member_id = user_id AND error_text IS NOT NULL
      AND failed.snapshot_date IN (earlier, later)
)
GROUP BY later, earlier, user_id, role_name
HAVING count(DISTINCT held.snapshot_date) = 1
