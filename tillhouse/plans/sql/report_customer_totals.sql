SELECT customer_id, amount AS total_amount
FROM (${fact_customer})
