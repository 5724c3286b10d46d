SELECT view_name, internal_code, partition_date, current_state, delivery_date, line_count, amount
FROM whole_sales
