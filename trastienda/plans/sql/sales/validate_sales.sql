WITH broken AS (
    SELECT view_name, internal_code, 'total_mismatch' AS rule_name
    FROM whole_sales
    WHERE coalesce(abs(total_amount_order - amount) > 0.01, true)
    UNION
    SELECT view_name, internal_code, 'missing_field'
    FROM sale_lines
    WHERE sku_code IS NULL OR amount IS NULL OR sale_date IS NULL OR sale_store_code IS NULL
    UNION
    SELECT view_name, internal_code, 'bad_quantity'
    FROM sale_lines
    WHERE quantity = 0 OR (quantity < 0 AND transaction_type = 'VENTA')
    UNION
    SELECT view_name, internal_code, 'delivered_before_sale'
    FROM whole_sales
    WHERE delivery_date < sale_date
)
SELECT broken.*, partition_date, total_amount_order, amount
FROM broken JOIN whole_sales USING (view_name, internal_code)
