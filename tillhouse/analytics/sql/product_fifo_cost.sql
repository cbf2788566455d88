WITH lots AS (
    SELECT product_id, quantity, unit_cost,
           sum(quantity) OVER (PARTITION BY product_id ORDER BY bought_at, purchase_id, supplier_id)
               - quantity AS units_before
    FROM purchases
    WHERE quantity > 0 AND bought_at IS NOT NULL AND unit_cost IS NOT NULL
), months AS (
    SELECT product_id, month_start, sum(quantity)::BIGINT AS sold_units,
           sum(sum(quantity)) OVER (PARTITION BY product_id ORDER BY month_start) AS sold_so_far
    FROM (${dated_sales})
    GROUP BY product_id, month_start
), taken AS (
    SELECT months.*, coalesce(unit_cost, 0) AS unit_cost,
           greatest(least(coalesce(quantity, 0), sold_so_far - units_before), 0)::BIGINT AS units
    FROM months LEFT JOIN lots USING (product_id)
)
SELECT product_id, month_start, sold_units,
       (sum(units) - lag(sum(units), 1, 0) OVER by_month)::BIGINT AS costed_units,
       (sum(units * unit_cost) - lag(sum(units * unit_cost), 1, 0) OVER by_month)::DECIMAL(18, 2)
           AS cost
FROM taken
GROUP BY product_id, month_start, sold_units
WINDOW by_month AS (PARTITION BY product_id ORDER BY month_start)
