SELECT 'employees' AS parent_table, employee_id AS parent_id, 'retail_sales' AS child_table,
       count(*) AS child_rows
FROM retail_sales JOIN employees USING (employee_id)
WHERE dismissed_at IS NOT NULL
GROUP BY employee_id
UNION ALL
SELECT 'products', product_id, child_table, count(*)
FROM (
    SELECT product_id, 'retail_sales' AS child_table FROM retail_sales
    UNION ALL SELECT product_id, 'purchases' FROM purchases
)
JOIN products USING (product_id)
WHERE category_id NOT BETWEEN 1 AND 8
GROUP BY product_id, child_table
