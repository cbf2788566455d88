SELECT quantity, amount, product_id, store_id, date_key, customer_id, employee_id
FROM (
    SELECT * FROM (${fact_product})
    UNION ALL BY NAME SELECT * FROM (${fact_customer})
    UNION ALL BY NAME SELECT * FROM (${fact_employee_store})
    UNION ALL BY NAME
    SELECT store_id, CASE WHEN sold_at = sale_date THEN s.date_key END AS date_key,
           count(*) AS quantity
    FROM (${dated_sales}) s
    JOIN employees USING (employee_id)
    GROUP BY store_id, sold_at, sale_date, s.date_key
    UNION ALL BY NAME
    SELECT customer_id::VARCHAR AS customer_id,
           CASE WHEN sold_at = sale_date THEN s.date_key END AS date_key,
           round(line_value, 2)::DECIMAL(18, 2) AS amount
    FROM (${latest_sales}) s
)
