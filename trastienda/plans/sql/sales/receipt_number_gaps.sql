WITH used AS (
    SELECT view_name, sale_store_code, pos, CAST(sequence_no AS BIGINT) AS number,
           count(DISTINCT internal_code) AS sale_count
    FROM sales_rows
    WHERE sale_store_code IS NOT NULL AND pos IS NOT NULL
      AND regexp_full_match(sequence_no, '[0-9]{1,18}')
    GROUP BY ALL
)
SELECT view_name, sale_store_code, pos, number + 1 AS first_number,
       lead(number) OVER (PARTITION BY view_name, sale_store_code, pos ORDER BY number) - 1
           AS last_number,
       'gap' AS problem, 0 AS sale_count
FROM used
QUALIFY last_number >= first_number
UNION ALL
SELECT view_name, sale_store_code, pos, number, number, 'reused', sale_count
FROM used
WHERE sale_count > 1
