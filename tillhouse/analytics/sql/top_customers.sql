SELECT (row_number() OVER (ORDER BY total_amount DESC, customer_id))::INT AS place,
       customer_id, customer_name, total_amount
FROM (SELECT customer_id::BIGINT AS customer_id, amount AS total_amount FROM (${fact_customer}))
LEFT JOIN (${all_customers}) USING (customer_id)
QUALIFY place <= 100
