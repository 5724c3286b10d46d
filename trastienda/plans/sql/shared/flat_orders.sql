-- Each order response with its outcome and ten fields.
WITH judged AS (
    SELECT *, CASE
        WHEN http_status // 100 IS DISTINCT FROM 2 THEN 'lookup_error'
        WHEN json_type(TRY_CAST(body AS JSON)) = 'NULL' THEN 'null_element'
        WHEN doc IS NULL THEN 'unreadable'
        WHEN 'NULL' IN (json_type(doc, '$.paymentData.transactions[0]'),
                        json_type(doc, '$.paymentData.transactions[0].payments[0]'),
                        json_type(doc, '$.cancellationRequests[0]')) THEN 'null_element'
        ELSE 'ok' END AS outcome,
        if(outcome = 'ok', doc, NULL) AS ok,
        ok -> '$.paymentData.transactions[0].payments[0]' AS payment
    FROM order_calls
)
SELECT response_id, tenant, order_id, outcome,
       ok ->> 'hostname' AS hostname,
       created.lima_text AS creation_date,
       canceled.lima_text AS cancellation_date,
       asked.lima_text AS cancellation_request_date,
       payment ->> 'id' AS payment_id,
       payment ->> 'paymentSystem' AS payment_system,
       payment ->> 'paymentSystemName' AS payment_system_name,
       ok ->> 'status' AS order_status,
       ok ->> 'statusDescription' AS order_status_description,
       CAST(ok ->> 'isCompleted' AS BOOLEAN) AS order_is_completed,
       fetched_at
FROM judged
LEFT JOIN date_texts AS created ON created.text = (ok ->> 'creationDate')
LEFT JOIN date_texts AS canceled ON canceled.text = (ok ->> '$.cancellationData.CancellationDate')
LEFT JOIN date_texts AS asked
    ON asked.text = (ok ->> '$.cancellationRequests[0].cancellationRequestDate')
