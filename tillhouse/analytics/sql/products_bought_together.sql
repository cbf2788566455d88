WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding FROM (${basket_items})
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       count(*) * (SELECT max(basket) FROM items) / (a.holding * b.holding) AS lift
FROM items a
JOIN items b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
HAVING count(*) >= 3
