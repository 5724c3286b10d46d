-- Each payment response with its outcome and ten fields.
SELECT response_id, company_code, order_id,
       CASE WHEN http_status // 100 IS DISTINCT FROM 2 THEN 'lookup_error'
            WHEN doc IS NOT NULL OR json_type(TRY_CAST(body AS JSON)) = 'NULL' THEN 'ok'
            ELSE 'unreadable' END AS outcome,
       clock_text AS payment_date,
       status AS payment_status,
       doc ->> 'paymentMethod' AS payment_method,
       doc ->> 'cardIssuer' AS card_issuer,
       doc ->> 'cardBrand' AS card_brand,
       doc ->> 'purchaseType' AS purchase_type,
       doc ->> 'trxType' AS trx_type,
       doc ->> 'trxStatus' AS trx_status,
       doc ->> 'trxResponse' AS trx_response,
       doc ->> 'message' AS message,
       fetched_at
FROM payment_calls
LEFT JOIN date_texts ON text = (doc ->> 'paymentDate')
