SELECT grouping(category_id, store_id, year)::INT AS summed_over, category_id, store_id, year,
       count(*) AS line_count, sum(s.quantity)::BIGINT AS quantity,
       round(sum(line_value), 2)::DECIMAL(18, 2) AS amount
FROM (SELECT *, year(sold_at)::INT AS year FROM (${dated_sales})) s
LEFT JOIN products USING (product_id)
LEFT JOIN employees USING (employee_id)
GROUP BY CUBE (category_id, store_id, year)
HAVING count(*) > 0
