SELECT employee_id, store_id, address, amount AS total_amount, quantity AS total_quantity
FROM (${fact_employee_store})
LEFT JOIN (${dim_store}) USING (store_id)
