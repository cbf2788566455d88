WITH fact AS (${fact_sales}), lines AS (
    SELECT *, product_id NOT IN (SELECT product_id FROM products) AS no_product,
           employee_id NOT IN (SELECT employee_id FROM employees) AS no_employee
    FROM (${dated_sales})
), source(grain, measure, total, dropped) AS (
    SELECT 'product', 'amount', sum(line_value), sum(line_value) FILTER (no_product) FROM lines
    UNION ALL SELECT 'customer', 'amount', sum(line_value), 0 FROM lines
    UNION ALL
    SELECT 'employee_store', 'amount', sum(line_value), sum(line_value) FILTER (no_employee)
    FROM lines
    UNION ALL
    SELECT 'product', 'units', sum(quantity)::BIGINT, (sum(quantity) FILTER (no_product))::BIGINT
    FROM lines
    UNION ALL
    SELECT 'employee_store', 'units', sum(quantity)::BIGINT,
           (sum(quantity) FILTER (no_employee))::BIGINT
    FROM lines
    UNION ALL SELECT 'store_day', 'lines', count(*), count(*) FILTER (no_employee) FROM lines
)
SELECT grain, measure,
       coalesce(total, 0)::DECIMAL(38, 4) AS source_total,
       coalesce(dropped, 0)::DECIMAL(38, 4) AS dropped_total,
       coalesce(if(measure = 'amount', amount, quantity), 0)::DECIMAL(38, 4) AS fact_total,
       (fact_total + dropped_total - source_total)::DECIMAL(38, 4) AS residual
FROM source
LEFT JOIN (
    SELECT grain, sum(amount) AS amount, sum(quantity)::BIGINT AS quantity FROM fact GROUP BY grain
) USING (grain)
