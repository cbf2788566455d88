SELECT row_number() OVER (ORDER BY sold_at, sale_id, employee_id, customer_id, product_id)
           AS new_sale_id,
       sale_id, customer_id, product_id, employee_id, sold_at
FROM retail_sales
