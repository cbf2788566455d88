WITH dimensions AS (${checked_dimensions}), accepted AS (
    SELECT section || ' ' || id AS member FROM dimensions WHERE reasons = []
)
SELECT grain AS section, amount, [reason FOR reason IN tests IF reason IS NOT NULL] AS reasons
FROM (
    SELECT *, [
        CASE WHEN product_id IS NOT NULL AND 'dim_product ' || product_id NOT IN (FROM accepted)
             THEN 'parent:product_id' END,
        CASE WHEN store_id IS NOT NULL AND 'dim_store ' || store_id NOT IN (FROM accepted)
             THEN 'parent:store_id' END,
        CASE WHEN customer_id IS NOT NULL AND 'dim_customer ' || customer_id NOT IN (FROM accepted)
             THEN 'parent:customer_id' END,
        CASE WHEN employee_id IS NOT NULL AND 'dim_employee ' || employee_id NOT IN (FROM accepted)
             THEN 'parent:employee_id' END
    ] AS tests
    FROM (${fact_sales})
)
UNION ALL SELECT section, NULL, reasons FROM dimensions
UNION ALL SELECT 'dim_date', NULL, [] FROM range(731)
UNION ALL SELECT 'dim_type', NULL, [] FROM range(3)
UNION ALL SELECT 'dim_category', NULL, [] FROM categories
