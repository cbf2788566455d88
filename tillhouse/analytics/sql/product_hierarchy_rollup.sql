SELECT CASE grouping(type_id, category_id, product_id)
           WHEN 0 THEN 'product' WHEN 1 THEN 'category' WHEN 3 THEN 'type' ELSE 'all' END AS level,
       type_id, category_id, product_id,
       sum(quantity)::BIGINT AS total_quantity, sum(amount)::DECIMAL(18, 2) AS total_amount
FROM (${fact_product})
JOIN (${dim_product}) USING (product_id)
JOIN categories USING (category_id)
GROUP BY ROLLUP (type_id, category_id, product_id)
HAVING count(*) > 0
