WITH sold AS (
    SELECT view_name, sale_store_code, CAST(sale_date AS DATE) AS sale_day, internal_code, amount
    FROM whole_sales
    WHERE is_live AND sale_store_code IS NOT NULL AND sale_date IS NOT NULL
), calendar AS (
    SELECT view_name, sale_store_code,
           CAST(unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY)) AS DATE)
               AS sale_day
    FROM sold
    GROUP BY view_name, sale_store_code
), daily AS (
    SELECT view_name, sale_store_code, sale_day, count(internal_code) AS sale_count,
           coalesce(sum(amount), 0) AS net_amount
    FROM calendar LEFT JOIN sold USING (view_name, sale_store_code, sale_day)
    GROUP BY ALL
)
SELECT *, sum(net_amount) OVER (store ROWS 6 PRECEDING) AS amount_7_days,
       lag(net_amount, 7) OVER store AS amount_week_before
FROM daily
WINDOW store AS (PARTITION BY view_name, sale_store_code ORDER BY sale_day)
