WITH monthly AS (
    SELECT category_id, month_start, round(sum(line_value), 2)::DECIMAL(18, 2) AS amount
    FROM (${dated_sales})
    JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT this.*, this.amount::DOUBLE / nullif(m.amount, 0)::DOUBLE AS month_ratio,
       this.amount::DOUBLE / nullif(y.amount, 0)::DOUBLE AS year_ratio
FROM monthly this
LEFT JOIN monthly m
    ON m.category_id = this.category_id AND m.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly y
    ON y.category_id = this.category_id AND y.month_start = this.month_start - INTERVAL 1 YEAR
