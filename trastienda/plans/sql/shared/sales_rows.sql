-- The unencrypted columns of both sales views.
SELECT * EXCLUDE (
    customer_document, customer_name, customer_last_name, customer_email, customer_phone)
FROM (
    SELECT 'a' AS view_name, * FROM sales_view_a
    UNION ALL BY NAME
    SELECT 'b' AS view_name, * FROM sales_view_b
)
