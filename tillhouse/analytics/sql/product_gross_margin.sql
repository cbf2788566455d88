WITH prices AS (
    SELECT product_id, bought_at, unit_cost
    FROM purchases
    WHERE bought_at IS NOT NULL AND unit_cost IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, bought_at
                               ORDER BY purchase_id DESC, supplier_id DESC) = 1
)
SELECT s.product_id, count(unit_cost) AS costed_lines,
       count(*) - count(unit_cost) AS uncosted_lines,
       round(coalesce(sum(quantity * unit_price) FILTER (unit_cost IS NOT NULL), 0), 2)
           ::DECIMAL(18, 2) AS revenue,
       coalesce(sum(quantity * unit_cost), 0)::DECIMAL(18, 2) AS cost,
       (revenue - cost)::DECIMAL(18, 2) AS margin
FROM retail_sales s
ASOF LEFT JOIN prices p ON s.product_id = p.product_id AND s.sold_at >= p.bought_at
GROUP BY s.product_id
