SELECT customer_id::VARCHAR AS customer_id,
       round(sum(quantity * unit_price), 2)::DECIMAL(18, 2) AS amount
FROM retail_sales
GROUP BY ALL
