SELECT quantity, amount, product_id, store_id, date_key, customer_id, employee_id, grain
FROM (
    SELECT *, 'product' AS grain FROM (${fact_product})
    UNION ALL BY NAME SELECT *, 'customer' AS grain FROM (${fact_customer})
    UNION ALL BY NAME SELECT *, 'employee_store' AS grain FROM (${fact_employee_store})
    UNION ALL BY NAME SELECT *, 'store_day' AS grain FROM (${fact_store_day})
    UNION ALL BY NAME SELECT *, 'last_purchase' AS grain FROM (${fact_last_purchase})
)
