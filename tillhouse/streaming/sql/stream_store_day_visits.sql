SELECT store_id, sold_at::DATE AS sale_date, count(*) AS visits
FROM retail_sales
JOIN employees USING (employee_id)
GROUP BY ALL
