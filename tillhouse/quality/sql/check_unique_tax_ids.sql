SELECT *, count(*) OVER (PARTITION BY table_name, tax_id) AS sharers
FROM (
    SELECT 'stores' AS table_name, store_id AS row_id, tax_id FROM stores
    UNION ALL SELECT 'employees', employee_id, tax_id FROM employees
)
QUALIFY sharers > 1
