SELECT category_id, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
       CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM (
    SELECT category_id, product_id,
           ln(unit_price) - avg(ln(unit_price)) OVER product AS x,
           ln(quantity) - avg(ln(quantity)) OVER product AS y,
           unit_price > min(unit_price) OVER product AS varies
    FROM retail_sales JOIN products USING (product_id)
    WHERE quantity > 0 AND unit_price > 0
    WINDOW product AS (PARTITION BY product_id)
)
GROUP BY category_id
