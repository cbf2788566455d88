SELECT product_id, category_id, quantity, amount
FROM (${fact_product})
JOIN products USING (product_id)
