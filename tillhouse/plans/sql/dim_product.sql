SELECT product_id, category_id, product_name,
       (CASE WHEN category_id <= 2 THEN 1 WHEN category_id <= 5 THEN 2 ELSE 3 END)::BIGINT AS type_id
FROM products
WHERE category_id BETWEEN 1 AND 8
