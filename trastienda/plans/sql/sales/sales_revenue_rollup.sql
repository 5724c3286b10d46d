SELECT CAST(3 - bit_count(grouping(tenant, department, category)) AS INT) AS depth,
       coalesce(tenant, 'ALL') AS sell_tenant_id,
       coalesce(department, 'ALL') AS department_code,
       coalesce(category, 'ALL') AS category_code,
       count(*) AS line_count,
       count(DISTINCT (view_name, internal_code)) AS sale_count,
       coalesce(sum(amount), 0) AS net_amount,
       coalesce(-sum(amount) FILTER (transaction_type = 'DEVOLUCION'), 0) AS returned_amount
FROM (
    SELECT *, coalesce(sell_tenant_id, 'unknown') AS tenant,
           coalesce(department_code, 'unknown') AS department,
           coalesce(category_code, 'unknown') AS category
    FROM sale_lines
    WHERE is_live
)
GROUP BY ROLLUP (tenant, department, category)
HAVING line_count > 0
