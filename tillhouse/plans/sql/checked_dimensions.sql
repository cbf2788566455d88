SELECT section, id, [reason FOR reason IN tests IF reason IS NOT NULL] AS reasons
FROM (
    SELECT 'dim_product' AS section, product_id::VARCHAR AS id,
           [CASE WHEN category_id NOT IN (SELECT category_id FROM categories)
                 THEN 'parent:category_id' END] AS tests
    FROM (${dim_product})
    UNION ALL
    SELECT 'dim_store', store_id::VARCHAR,
           [CASE WHEN length(rtrim(address, ' ')) > 255 THEN 'width:address' END,
            CASE WHEN count(*) OVER (PARTITION BY tax_id) > 1 THEN 'unique:tax_id' END]
    FROM (${dim_store})
    UNION ALL
    SELECT 'dim_customer', customer_id,
           [CASE WHEN customer_name IS NULL THEN 'null:customer_name' END,
            CASE WHEN length(customer_id) > 11 THEN 'width:customer_id' END,
            CASE WHEN length(rtrim(customer_name, ' ')) > 100 THEN 'width:customer_name' END]
    FROM (${dim_customer})
    UNION ALL
    SELECT 'dim_employee', employee_id::VARCHAR,
           [CASE WHEN length(rtrim(employee_name, ' ')) > 100 THEN 'width:employee_name' END,
            CASE WHEN count(*) OVER (PARTITION BY tax_id) > 1 THEN 'unique:tax_id' END]
    FROM employees
)
