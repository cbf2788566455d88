WITH fact AS (${fact_sales_untagged})
SELECT 'category' AS report, * FROM fact
WHERE customer_id IS NULL AND coalesce(store_id, employee_id, date_key) IS NULL
UNION ALL
SELECT 'customer', * FROM fact
WHERE coalesce(quantity, store_id, employee_id, date_key) IS NULL
UNION ALL
SELECT 'employee', * FROM fact
WHERE customer_id IS NULL AND coalesce(product_id, date_key) IS NULL
UNION ALL
SELECT 'visits', * FROM fact
WHERE customer_id IS NULL AND coalesce(amount, product_id, employee_id) IS NULL
UNION ALL
SELECT 'last_purchase', * FROM fact
WHERE date_key IS NOT NULL AND coalesce(quantity, product_id, store_id, employee_id) IS NULL
