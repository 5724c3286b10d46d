-- Each order response once. Only a good one has a doc.
SELECT calls.*, doc, doc ->> 'status' AS status
FROM (SELECT DISTINCT * FROM order_responses) AS calls
LEFT JOIN readable_bodies ON kind = 'order' AND id = response_id AND http_status // 100 = 2
