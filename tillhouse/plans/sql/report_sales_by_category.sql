SELECT type_id, ['Alimento', 'Eletrodoméstico', 'Vestuário'][type_id] AS type_name,
       category_id, category_name,
       sum(quantity)::BIGINT AS total_quantity, sum(amount)::DECIMAL(18, 2) AS total_amount
FROM (${fact_product})
JOIN (${dim_product}) USING (product_id)
JOIN categories USING (category_id)
GROUP BY ALL
