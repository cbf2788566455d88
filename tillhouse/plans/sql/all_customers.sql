SELECT customer_id, coalesce(c.customer_name, l.customer_name) AS customer_name
FROM customers c
FULL JOIN legacy_customers l USING (customer_id)
