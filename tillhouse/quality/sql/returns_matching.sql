SELECT r.sale_id, r.customer_id, r.product_id, r.employee_id, s.sale_id AS original_sale_id,
       s.unit_price AS original_price, (r.sold_at::DATE - s.sold_at::DATE)::INT AS days_after
FROM (FROM retail_sales WHERE quantity < 0) r
LEFT JOIN (FROM retail_sales WHERE quantity > 0) s
    ON s.customer_id = r.customer_id AND s.product_id = r.product_id AND s.sold_at <= r.sold_at
QUALIFY row_number() OVER (PARTITION BY r.sale_id, r.customer_id, r.product_id, r.employee_id
                           ORDER BY s.sold_at DESC, s.sale_id DESC, s.employee_id DESC) = 1
