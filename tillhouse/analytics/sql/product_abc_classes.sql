SELECT product_id, amount, place,
       CASE WHEN amount <= 0 THEN 'none'
            WHEN earlier * 100 < total * 80 THEN 'A'
            WHEN earlier * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best_first AS place, sum(amount) OVER best_first - amount AS earlier,
           sum(amount) FILTER (amount > 0) OVER () AS total
    FROM (
        SELECT product_id, coalesce(f.amount, 0)::DECIMAL(18, 2) AS amount
        FROM products LEFT JOIN (${fact_product}) f USING (product_id)
    )
    WINDOW best_first AS (ORDER BY amount DESC, product_id)
)
