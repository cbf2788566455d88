SELECT employee_id, store_id, sum(s.quantity)::BIGINT AS quantity,
       round(sum(s.quantity * unit_price), 2)::DECIMAL(18, 2) AS amount
FROM retail_sales s
JOIN employees USING (employee_id)
GROUP BY employee_id, store_id
