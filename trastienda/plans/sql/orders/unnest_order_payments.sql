WITH transactions AS (
    SELECT tenant, order_id,
           generate_subscripts(doc -> '$.paymentData.transactions[*]', 1) AS transaction_no,
           unnest(doc -> '$.paymentData.transactions[*]') AS entry
    FROM order_documents
), payments AS (
    SELECT *, generate_subscripts(entry -> '$.payments[*]', 1) AS payment_no,
           unnest(entry -> '$.payments[*]') AS payment
    FROM transactions
)
SELECT tenant, order_id,
       CAST(transaction_no AS INT) AS transaction_no,
       CAST(payment_no AS INT) AS payment_no,
       payment ->> 'id' AS payment_id,
       payment ->> 'paymentSystem' AS payment_system,
       payment ->> 'paymentSystemName' AS payment_system_name,
       transaction_no = 1 AND payment_no = 1 AS in_report,
       count(*) OVER (PARTITION BY tenant, order_id) AS order_payments
FROM payments
WHERE json_type(payment) = 'OBJECT'
