WITH product AS (${dim_product}), store AS (${dim_store}), buyer AS (${dim_customer}),
fact AS (${fact_sales}), counted(rule_name, violations) AS (
    SELECT 'customer_name_null', count(*) FROM buyer WHERE customer_name IS NULL
    UNION ALL
    SELECT 'customer_id_width', count(*) FROM buyer WHERE length(customer_id) > 11
    UNION ALL
    SELECT 'customer_name_width', count(*) FROM buyer WHERE length(rtrim(customer_name, ' ')) > 100
    UNION ALL
    SELECT 'employee_name_width', count(*) FROM employees
    WHERE length(rtrim(employee_name, ' ')) > 100
    UNION ALL
    SELECT 'store_address_width', count(*) FROM store WHERE length(rtrim(address, ' ')) > 255
    UNION ALL
    SELECT 'store_tax_id_unique', count(*)
    FROM (SELECT 1 FROM store QUALIFY count(*) OVER (PARTITION BY tax_id) > 1)
    UNION ALL
    SELECT 'employee_tax_id_unique', count(*)
    FROM (SELECT 1 FROM employees QUALIFY count(*) OVER (PARTITION BY tax_id) > 1)
    UNION ALL
    SELECT 'product_category', count(*) FROM product ANTI JOIN categories USING (category_id)
    UNION ALL
    SELECT 'fact_reference', count(*) FROM fact
    WHERE (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product))
       OR (store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store))
       OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM buyer))
       OR (employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees))
    UNION ALL
    SELECT 'fact_amount_width', count(*) FROM fact WHERE abs(amount) > 99999999.99
    UNION ALL
    SELECT 'fact_quantity_width', count(*) FROM fact
    WHERE quantity NOT BETWEEN -2147483648 AND 2147483647
)
SELECT *, sum(violations) OVER () = 0 AS published
FROM counted
