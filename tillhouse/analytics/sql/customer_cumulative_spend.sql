SELECT customer_id, month_start, round(sum(line_value), 2)::DECIMAL(18, 2) AS amount,
       round(sum(sum(line_value)) OVER (PARTITION BY customer_id ORDER BY month_start), 2)
           ::DECIMAL(18, 2) AS cumulative_amount
FROM (${dated_sales})
GROUP BY customer_id, month_start
