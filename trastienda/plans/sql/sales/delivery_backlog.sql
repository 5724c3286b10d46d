WITH days_since_sale AS (
    SELECT *, CAST(sale_date AS DATE) AS sale_day,
           CAST(unnest(generate_series(
               CAST(sale_date AS DATE), (SELECT max(partition_date) FROM sales_rows), INTERVAL 1 DAY
           )) AS DATE) AS backlog_day
    FROM whole_sales
    WHERE is_purchase AND delivery_mode IN ('DOMICILIO', 'RETIRO') AND origin_store_code IS NOT NULL
)
SELECT view_name, origin_store_code, backlog_day, count(*) AS open_sales,
       sum(amount) AS open_amount, CAST(max(backlog_day - sale_day) AS INT) AS oldest_days
FROM days_since_sale
WHERE delivery_date IS NULL OR backlog_day < CAST(delivery_date AS DATE)
GROUP BY view_name, origin_store_code, backlog_day
