SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, employee_id, sold_at) AS basket, product_id
FROM retail_sales
WHERE quantity > 0
