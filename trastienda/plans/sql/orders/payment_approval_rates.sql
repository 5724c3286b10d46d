SELECT CAST(grouping(company, method, issuer) AS INT) AS rolled_up,
       coalesce(company, 'ALL') AS company_code,
       coalesce(method, 'ALL') AS payment_method,
       coalesce(issuer, 'ALL') AS card_issuer,
       count(*) AS payments,
       count(*) FILTER (status = 'APPROVED') AS approved,
       count(*) FILTER (status = 'DECLINED') AS declined,
       count(*) FILTER (status = 'REFUNDED') AS refunded,
       (approved + refunded) / nullif(approved + refunded + declined, 0) AS approval_rate
FROM (
    SELECT status, company_code AS company,
           coalesce(doc ->> 'paymentMethod', 'unknown') AS method,
           coalesce(doc ->> 'cardIssuer', 'unknown') AS issuer
    FROM payment_documents
)
GROUP BY CUBE (company, method, issuer)
HAVING payments > 0
