SELECT store_id, date_key, count(*) AS quantity
FROM (${dated_sales})
JOIN employees USING (employee_id)
GROUP BY store_id, sale_date, date_key
