SELECT sale_id, customer_id, product_id, employee_id, sold_at,
       round(line_value, 2)::DECIMAL(18, 2) AS amount
FROM (${latest_sales})
