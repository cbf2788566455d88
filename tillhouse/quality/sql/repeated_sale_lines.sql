SELECT customer_id, product_id, employee_id, sold_at, quantity, unit_price,
       count(*) AS copies, min(sale_id) AS first_sale_id,
       (sum(quantity * unit_price) - quantity * unit_price)::DECIMAL(38, 4) AS excess_value
FROM retail_sales
GROUP BY customer_id, product_id, employee_id, sold_at, quantity, unit_price
HAVING copies > 1
