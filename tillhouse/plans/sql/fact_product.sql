SELECT product_id, sum(s.quantity)::BIGINT AS quantity,
       round(sum(s.quantity * unit_price), 2)::DECIMAL(18, 2) AS amount
FROM retail_sales s
JOIN products USING (product_id)
GROUP BY product_id
