SELECT customer_id, product_id, line_value, sold_at,
       (DATE '2025-01-15' - sale_date)::INT AS days_elapsed
FROM (${latest_sales})
