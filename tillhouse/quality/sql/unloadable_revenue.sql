WITH lines AS (${dated_sales})
SELECT month_start, reason, count(*) AS line_count,
       round(sum(line_value), 2)::DECIMAL(18, 2) AS amount
FROM (
    SELECT lines.*, 'product_unknown' AS reason FROM lines ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT lines.*, 'product_untyped' FROM lines JOIN products USING (product_id)
    WHERE category_id NOT BETWEEN 1 AND 8
    UNION ALL
    SELECT lines.*, 'customer_unknown' FROM lines ANTI JOIN (${all_customers}) USING (customer_id)
    UNION ALL
    SELECT lines.*, 'employee_unknown' FROM lines ANTI JOIN employees USING (employee_id)
    UNION ALL
    SELECT lines.*, 'store_unlisted'
    FROM lines JOIN employees USING (employee_id) ANTI JOIN (${dim_store}) USING (store_id)
    UNION ALL
    SELECT lines.*, 'outside_calendar' FROM lines WHERE date_key IS NULL
)
GROUP BY ALL
