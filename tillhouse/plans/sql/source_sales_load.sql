SELECT row_number() OVER (ORDER BY line_no) AS sale_id, line_no, customer_id, product_id,
       employee_id, sold_at, try_cast(quantity AS BIGINT) AS quantity,
       try_cast(unit_price AS DECIMAL(12, 4)) AS unit_price
FROM (${screened_feed})
WHERE reason IS NULL
