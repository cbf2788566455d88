WITH cells AS (
    SELECT 'states' AS table_name, * FROM (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM states) UNPIVOT (cell FOR column_name IN (*)))
    UNION ALL SELECT 'cities', * FROM (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM cities) UNPIVOT (cell FOR column_name IN (*)))
    UNION ALL SELECT 'addresses', * FROM (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM addresses) UNPIVOT (cell FOR column_name IN (*)))
    UNION ALL SELECT 'stores', * FROM (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM stores) UNPIVOT (cell FOR column_name IN (*)))
    UNION ALL SELECT 'employees', * FROM (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM employees) UNPIVOT (cell FOR column_name IN (*)))
    UNION ALL SELECT 'customers', * FROM (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM customers) UNPIVOT (cell FOR column_name IN (*)))
    UNION ALL SELECT 'legacy_customers', * FROM (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM legacy_customers)
        UNPIVOT (cell FOR column_name IN (*)))
    UNION ALL SELECT 'categories', * FROM (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM categories) UNPIVOT (cell FOR column_name IN (*)))
    UNION ALL SELECT 'products', * FROM (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM products) UNPIVOT (cell FOR column_name IN (*)))
    UNION ALL SELECT 'retail_sales', * FROM (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM retail_sales) UNPIVOT (cell FOR column_name IN (*)))
    UNION ALL SELECT 'purchases', * FROM (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM purchases) UNPIVOT (cell FOR column_name IN (*)))
), declared(table_name, digits, characters) AS (
    VALUES
    ('states', MAP {}, MAP {'state_code': 2, 'state_name': 255}),
    ('cities', MAP {'city_id': 10}, MAP {'state_code': 2, 'city_name': 255}),
    ('addresses', MAP {'address_id': 10, 'city_id': 10},
     MAP {'state_code': 2, 'street': 255, 'house_number': 10, 'complement': 255, 'landmark': 255,
          'district': 255, 'postal_code': 15}),
    ('stores', MAP {'store_id': 10, 'address_id': 10, 'head_office_id': 10},
     MAP {'tax_id': 20, 'state_registration': 20}),
    ('employees', MAP {'employee_id': 10, 'store_id': 10, 'address_id': 10},
     MAP {'employee_name': 255, 'tax_id': 17, 'id_card': 15, 'status': 20}),
    ('customers', MAP {'customer_id': 15},
     MAP {'customer_name': 255, 'home_phone': 255, 'mobile_phone': 255}),
    ('legacy_customers', MAP {'customer_id': 15}, MAP {'customer_name': 255}),
    ('categories', MAP {'category_id': 10}, MAP {'category_name': 255}),
    ('products', MAP {'product_id': 10, 'category_id': 10}, MAP {'product_name': 255}),
    ('retail_sales',
     MAP {'sale_id': 10, 'customer_id': 15, 'product_id': 10, 'employee_id': 10, 'quantity': 10},
     MAP {}),
    ('purchases', MAP {'purchase_id': 10, 'product_id': 10, 'supplier_id': 10, 'quantity': 10},
     MAP {})
), limits(table_name, column_name, max_length, is_number) AS (
    SELECT table_name, unnest(map_keys(digits)), unnest(map_values(digits)), true FROM declared
    UNION ALL
    SELECT table_name, unnest(map_keys(characters)), unnest(map_values(characters)), false
    FROM declared
)
SELECT table_name, column_name, max_length, max(used)::INT AS longest,
       count(*) FILTER (used > max_length) AS rows_over
FROM (
    SELECT *, length(if(is_number, ltrim(cell, '-'), rtrim(cell, ' '))) AS used
    FROM limits LEFT JOIN cells USING (table_name, column_name)
)
GROUP BY table_name, column_name, max_length
