SELECT coalesce(c.customer_id, l.customer_id) AS customer_id,
       coalesce(c.customer_name, l.customer_name) AS customer_name,
       CASE WHEN l.customer_id IS NULL THEN 'inserted'
            WHEN c.customer_id IS NULL THEN 'kept'
            WHEN c.customer_name = l.customer_name THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM customers c
FULL JOIN legacy_customers l ON c.customer_id = l.customer_id
