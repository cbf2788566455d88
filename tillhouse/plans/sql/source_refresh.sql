SELECT 'retail_sales' AS table_name, count(*) AS row_count, 0::BIGINT AS null_cells
FROM retail_sales
UNION ALL SELECT 'products', count(*), 0 FROM products
UNION ALL SELECT 'categories', count(*), 0 FROM categories
UNION ALL SELECT 'cities', count(*), 0 FROM cities
UNION ALL SELECT 'states', count(*), 0 FROM states
UNION ALL SELECT 'customers', count(*), count(*) - count(mobile_phone) FROM customers
UNION ALL SELECT 'legacy_customers', count(*), count(*) - count(customer_name) FROM legacy_customers
UNION ALL SELECT 'employees', count(*), count(*) - count(dismissed_at) FROM employees
UNION ALL
SELECT 'stores', count(*),
       3 * count(*) - count(address_id) - count(head_office_id) - count(state_registration)
FROM stores
UNION ALL
SELECT 'addresses', count(*), 2 * count(*) - count(complement) - count(landmark) FROM addresses
UNION ALL
SELECT 'purchases', count(*), 3 * count(*) - count(bought_at) - count(quantity) - count(unit_cost)
FROM purchases
