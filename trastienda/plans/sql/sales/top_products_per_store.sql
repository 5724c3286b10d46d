WITH products AS (
    SELECT view_name, sale_store_code, sku_code, min(product_name) AS product_name,
           coalesce(sum(amount), 0) AS net_amount, count(DISTINCT internal_code) AS sale_count
    FROM sale_lines
    WHERE is_live AND sale_store_code IS NOT NULL AND sku_code IS NOT NULL
    GROUP BY ALL
)
SELECT view_name, sale_store_code,
       CAST(row_number() OVER (
           PARTITION BY view_name, sale_store_code ORDER BY net_amount DESC, sku_code) AS INT)
           AS rank_no,
       sku_code, product_name, net_amount, sale_count
FROM products
QUALIFY rank_no <= 10
