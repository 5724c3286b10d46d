-- Each payment response once. Only a good one has a doc.
SELECT calls.*, doc, doc ->> 'status' AS status
FROM (SELECT DISTINCT * FROM payment_responses) AS calls
LEFT JOIN readable_bodies ON kind = 'payment' AND id = response_id AND http_status // 100 = 2
