-- The distinct rows of each sale's newest load, with what kind of sale they belong to.
SELECT *, quantity * CAST(price AS DECIMAL(20, 2)) AS amount,
       min(current_state) OVER sale IS DISTINCT FROM 'ANULADO' AS is_live,
       is_live AND min(transaction_type) OVER sale = 'VENTA' AS is_purchase
FROM (
    SELECT DISTINCT *
    FROM sales_rows
    QUALIFY partition_date = max(partition_date) OVER (PARTITION BY view_name, internal_code)
)
WINDOW sale AS (PARTITION BY view_name, internal_code)
