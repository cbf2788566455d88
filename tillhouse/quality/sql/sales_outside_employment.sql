SELECT employee_id, store_id,
       count(*) FILTER (sale_date < hired_at::DATE) AS lines_before_hire,
       count(*) FILTER (sale_date >= hired_at::DATE) AS lines_after_dismissal,
       round(sum(line_value), 2)::DECIMAL(18, 2) AS amount
FROM (${dated_sales})
JOIN employees USING (employee_id)
WHERE sale_date < hired_at::DATE OR sale_date > dismissed_at::DATE
GROUP BY ALL
