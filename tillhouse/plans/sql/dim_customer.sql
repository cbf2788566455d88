SELECT customer_id::VARCHAR AS customer_id, customer_name
FROM (${all_customers})
