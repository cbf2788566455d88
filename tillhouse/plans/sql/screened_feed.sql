SELECT *,
       CASE WHEN NOT EXISTS (FROM customers c WHERE c.customer_id = f.customer_id)
                THEN 'customer_id'
            WHEN NOT EXISTS (FROM products p WHERE p.product_id = f.product_id)
                THEN 'product_id'
            WHEN NOT EXISTS (FROM employees e WHERE e.employee_id = f.employee_id)
                THEN 'employee_id'
            WHEN (regexp_full_match(sold_on, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *')
                  AND year(sold_at) >= 1753) IS NOT TRUE
                THEN 'sold_on'
            WHEN regexp_full_match(quantity, ' *-?[0-9]{1,10} *') IS NOT TRUE
                THEN 'quantity'
            WHEN regexp_full_match(unit_price, ' *-?[0-9]{1,8}([.][0-9]{1,4})? *') IS NOT TRUE
                THEN 'unit_price'
       END AS reason
FROM (SELECT DISTINCT *, try_strptime(trim(sold_on, ' '), '%m/%d/%Y') AS sold_at FROM sale_feed) f
