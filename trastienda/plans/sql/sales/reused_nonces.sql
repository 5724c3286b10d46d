WITH ciphertexts AS (
    SELECT DISTINCT view_name,
           unnest(['customer_document', 'customer_name', 'customer_last_name', 'customer_email',
                   'customer_phone']) AS column_name,
           hex(unnest([customer_document, customer_name, customer_last_name, customer_email,
                       customer_phone])) AS digits
    FROM (
        SELECT 'a' AS view_name, * FROM sales_view_a
        UNION ALL BY NAME
        SELECT 'b' AS view_name, * FROM sales_view_b
    )
)
SELECT view_name, column_name,
       count(DISTINCT nonce) AS nonce_count,
       count(DISTINCT nonce) FILTER (uses > 1) AS reused_nonces,
       count(*) FILTER (uses > 1) AS exposed_values
FROM (
    SELECT *, digits[:24] AS nonce,
           count(*) OVER (PARTITION BY view_name, column_name, nonce) AS uses
    FROM ciphertexts
    WHERE len(digits) >= 56
)
GROUP BY view_name, column_name
