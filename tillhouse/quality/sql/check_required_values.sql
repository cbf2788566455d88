SELECT DISTINCT 'sale_feed' AS table_name, line_no AS row_id, column_name
FROM (
    SELECT line_no,
           unnest(['customer_id', 'product_id', 'employee_id', 'sold_on', 'quantity', 'unit_price'])
               AS column_name,
           unnest([customer_id IS NULL, product_id IS NULL, employee_id IS NULL, sold_on IS NULL,
                   quantity IS NULL, unit_price IS NULL]) AS is_null
    FROM sale_feed
)
WHERE is_null
UNION ALL
SELECT 'legacy_customers', customer_id, 'customer_name'
FROM legacy_customers
ANTI JOIN customers USING (customer_id)
WHERE customer_name IS NULL
