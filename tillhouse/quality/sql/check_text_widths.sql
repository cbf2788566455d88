SELECT table_name, row_id, column_name, length(rtrim(cell, ' '))::INT AS actual_length, max_length
FROM (
    SELECT 'dim_customer' AS table_name, customer_id AS row_id, 'customer_id' AS column_name,
           customer_id::VARCHAR AS cell, 11 AS max_length
    FROM (${all_customers})
    UNION ALL
    SELECT 'dim_customer', customer_id, 'customer_name', customer_name, 100 FROM (${all_customers})
    UNION ALL SELECT 'dim_employee', employee_id, 'employee_name', employee_name, 100 FROM employees
    UNION ALL SELECT 'dim_store', store_id, 'address', address, 255 FROM (${dim_store})
)
WHERE actual_length > max_length
