WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY view_name, sku_code) AS baskets,
           count(DISTINCT internal_code) OVER (PARTITION BY view_name) AS all_baskets
    FROM (
        SELECT DISTINCT view_name, internal_code, sku_code
        FROM sale_lines
        WHERE is_purchase AND sku_code IS NOT NULL
    )
)
SELECT view_name, one.sku_code AS first_sku, other.sku_code AS second_sku,
       count(*) AS pair_baskets,
       min(one.baskets) AS first_baskets,
       min(other.baskets) AS second_baskets,
       pair_baskets * min(one.all_baskets) / (first_baskets * second_baskets) AS lift
FROM items AS one JOIN items AS other USING (view_name, internal_code)
WHERE one.sku_code < other.sku_code
GROUP BY view_name, first_sku, second_sku
HAVING pair_baskets >= 3
