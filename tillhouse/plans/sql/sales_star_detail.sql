SELECT sale_id, customer_id, product_id, employee_id, date_key, products.category_id, type_id,
       store_id, customer_name, quantity, line_value
FROM (${dated_sales})
LEFT JOIN products USING (product_id)
LEFT JOIN (${dim_product}) USING (product_id)
LEFT JOIN employees USING (employee_id)
LEFT JOIN (${all_customers}) USING (customer_id)
