WITH fact AS (${fact_sales})
SELECT table_name, column_name, count(id) AS checked_rows, min(id) AS least_key,
       max(id) AS greatest_key,
       count(id) FILTER (id NOT BETWEEN -2147483648 AND 2147483647) AS misfit_rows,
       count(DISTINCT id) FILTER (id NOT BETWEEN -2147483648 AND 2147483647) AS misfit_keys
FROM (
    SELECT table_name, column_name, unnest(coalesce(ids, [NULL])) AS id
    FROM (
        SELECT 'dim_category', 'category_id', list(category_id) FROM categories
        UNION ALL SELECT 'dim_product', 'product_id', list(product_id) FROM (${dim_product})
        UNION ALL SELECT 'dim_store', 'store_id', list(store_id) FROM (${dim_store})
        UNION ALL SELECT 'dim_employee', 'employee_id', list(employee_id) FROM employees
        UNION ALL SELECT 'fact_sales', 'product_id', list(product_id) FROM fact
        UNION ALL SELECT 'fact_sales', 'store_id', list(store_id) FROM fact
        UNION ALL SELECT 'fact_sales', 'employee_id', list(employee_id) FROM fact
    ) listed(table_name, column_name, ids)
)
GROUP BY ALL
