SELECT product_id, month_start, list_price, count(*) AS line_count,
       sum((unit_price < list_price)::INT)::BIGINT AS discounted_lines,
       round(sum(line_value), 2)::DECIMAL(18, 2) AS revenue,
       round(sum((unit_price < list_price)::INT * quantity * (list_price - unit_price)), 2)
           ::DECIMAL(18, 2) AS discount
FROM (${dated_sales})
LEFT JOIN (
    SELECT product_id, min(list_price) AS list_price FROM product_items WHERE list_price > 0 GROUP BY ALL
) USING (product_id)
GROUP BY ALL
