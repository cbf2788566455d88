SELECT line_no, sale_id IS NOT NULL AS accepted, f.customer_id, f.product_id, f.employee_id,
       s.sold_at, s.quantity, s.unit_price
FROM (SELECT DISTINCT * FROM sale_feed) f
LEFT JOIN (${source_sales_load}) s USING (line_no)
