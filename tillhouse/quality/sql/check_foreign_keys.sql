SELECT reference_name, missing_key, count(*) AS child_rows
FROM (
    SELECT 'cities.state_code' AS reference_name, state_code AS missing_key
    FROM cities ANTI JOIN states USING (state_code)
    UNION ALL SELECT 'addresses.city_id', city_id || '|' || state_code
    FROM addresses ANTI JOIN cities USING (city_id, state_code)
    UNION ALL SELECT 'stores.address_id', address_id::VARCHAR
    FROM stores ANTI JOIN addresses USING (address_id)
    UNION ALL SELECT 'employees.address_id', address_id::VARCHAR
    FROM employees ANTI JOIN addresses USING (address_id)
    UNION ALL SELECT 'employees.store_id', store_id::VARCHAR
    FROM employees ANTI JOIN stores USING (store_id)
    UNION ALL SELECT 'products.category_id', category_id::VARCHAR
    FROM products ANTI JOIN categories USING (category_id)
    UNION ALL SELECT 'retail_sales.customer_id', customer_id::VARCHAR
    FROM retail_sales ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'retail_sales.employee_id', employee_id::VARCHAR
    FROM retail_sales ANTI JOIN employees USING (employee_id)
    UNION ALL SELECT 'retail_sales.product_id', product_id::VARCHAR
    FROM retail_sales ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'purchases.product_id', product_id::VARCHAR
    FROM purchases ANTI JOIN products USING (product_id)
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
