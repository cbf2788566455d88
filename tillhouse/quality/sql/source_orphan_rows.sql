WITH sold AS (
    SELECT *, concat_ws('|', sale_id, employee_id, customer_id, product_id) AS own FROM retail_sales
), bought AS (
    SELECT *, concat_ws('|', purchase_id, product_id, supplier_id) AS own FROM purchases
), given AS (
    SELECT *, concat_ws('|', employee_id, role_id) AS own FROM employee_roles
)
FROM (
    SELECT 'cities.state_code' AS reference_name, city_id || '|' || state_code AS row_key,
           state_code AS missing_key
    FROM cities ANTI JOIN states USING (state_code)
    UNION ALL SELECT 'addresses.city_id', address_id, city_id || '|' || state_code
    FROM addresses ANTI JOIN cities USING (city_id, state_code)
    UNION ALL SELECT 'stores.address_id', store_id, address_id
    FROM stores ANTI JOIN addresses USING (address_id)
    UNION ALL SELECT 'suppliers.address_id', supplier_id, address_id
    FROM suppliers ANTI JOIN addresses USING (address_id)
    UNION ALL SELECT 'employees.address_id', employee_id, address_id
    FROM employees ANTI JOIN addresses USING (address_id)
    UNION ALL SELECT 'employees.store_id', employee_id, store_id
    FROM employees ANTI JOIN stores USING (store_id)
    UNION ALL SELECT 'products.category_id', product_id, category_id
    FROM products ANTI JOIN categories USING (category_id)
    UNION ALL SELECT 'retail_sales.customer_id', own, customer_id
    FROM sold ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'retail_sales.employee_id', own, employee_id
    FROM sold ANTI JOIN employees USING (employee_id)
    UNION ALL SELECT 'retail_sales.product_id', own, product_id
    FROM sold ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'purchases.product_id', own, product_id
    FROM bought ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'purchases.supplier_id', own, supplier_id
    FROM bought ANTI JOIN suppliers USING (supplier_id)
    UNION ALL SELECT 'employee_roles.employee_id', own, employee_id
    FROM given ANTI JOIN employees USING (employee_id)
    UNION ALL SELECT 'employee_roles.role_id', own, role_id
    FROM given ANTI JOIN roles USING (role_id)
    UNION ALL SELECT 'product_items.product_id', concat_ws('|', item_id, product_id, family), product_id
    FROM product_items ANTI JOIN products USING (product_id)
)
WHERE missing_key IS NOT NULL
