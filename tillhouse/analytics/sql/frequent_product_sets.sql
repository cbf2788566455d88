WITH RECURSIVE items AS MATERIALIZED (
    SELECT *, max(basket) OVER () AS all_baskets FROM (${basket_items})
), held AS (
    SELECT basket, product_id::VARCHAR AS product_ids, product_id AS greatest_id, 1 AS set_size,
           count(*) OVER (PARTITION BY product_id) AS baskets
    FROM items
    QUALIFY baskets >= 10 AND baskets * 5000 >= all_baskets
    UNION ALL
    SELECT basket, product_ids || ',' || product_id, product_id, set_size + 1,
           count(*) OVER (PARTITION BY product_ids, product_id) AS together
    FROM held JOIN items USING (basket)
    WHERE product_id > greatest_id
    QUALIFY together >= 10 AND together * 5000 >= all_baskets
)
SELECT DISTINCT product_ids, set_size, baskets
FROM held
