SELECT product_id, date_trunc('month', day)::DATE AS month_start,
       sum(bought)::BIGINT AS bought_units, sum(sold)::BIGINT AS sold_units,
       arg_max(stock, day)::BIGINT AS closing_stock, min(stock)::BIGINT AS lowest_stock
FROM (
    SELECT *, sum(bought - sold) OVER (PARTITION BY product_id ORDER BY day) AS stock
    FROM (
        SELECT product_id, bought_at::DATE AS day, quantity AS bought, 0 AS sold
        FROM purchases
        WHERE bought_at IS NOT NULL AND quantity IS NOT NULL
        UNION ALL
        SELECT product_id, sold_at::DATE, 0, quantity FROM retail_sales
    )
)
GROUP BY ALL
