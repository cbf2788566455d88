SELECT customer_id::VARCHAR AS customer_id, date_key, round(line_value, 2)::DECIMAL(18, 2) AS amount
FROM (${latest_sales})
