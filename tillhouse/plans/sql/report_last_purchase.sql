SELECT sale_date AS last_purchase_date, round(line_value, 2)::DECIMAL(18, 2) AS amount,
       customer_id::VARCHAR AS customer_id, (DATE '2025-01-15' - sale_date)::INT AS days_elapsed
FROM (${latest_sales})
WHERE date_key IS NOT NULL
