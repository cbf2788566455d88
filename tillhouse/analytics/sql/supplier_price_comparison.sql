WITH used AS (
    SELECT *, date_trunc('month', bought_at) AS month_start FROM purchases
    WHERE quantity > 0 AND bought_at IS NOT NULL AND unit_cost IS NOT NULL
), compared AS (
    SELECT *, (SELECT min(r.unit_cost) FROM used r
               WHERE r.product_id = u.product_id AND r.month_start = u.month_start
                 AND r.supplier_id <> u.supplier_id) AS rival_cost
    FROM used u
)
SELECT supplier_id, legal_name, count(quantity) AS line_count,
       coalesce(sum(quantity * unit_cost), 0)::DECIMAL(38, 2) AS spend,
       count(rival_cost) AS compared_lines,
       count(*) FILTER (unit_cost <= rival_cost) AS cheapest_lines,
       coalesce(sum(quantity * (unit_cost - rival_cost)), 0)::DECIMAL(38, 2) AS excess_cost
FROM suppliers FULL JOIN compared USING (supplier_id)
GROUP BY ALL
