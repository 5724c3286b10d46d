-- Each sale with its own values, its number of lines and its amount.
SELECT view_name, internal_code, min(COLUMNS(* EXCLUDE (view_name, internal_code, amount))),
       count(*) AS line_count, coalesce(sum(amount), 0) AS amount
FROM sale_lines
GROUP BY view_name, internal_code
