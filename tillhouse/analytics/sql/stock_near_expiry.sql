WITH stock AS (
    SELECT product_id, sum(units)::BIGINT AS stock_units
    FROM (
        SELECT product_id, bought_at AS moved_at, quantity AS units FROM purchases
        UNION ALL SELECT product_id, sold_at, -quantity FROM retail_sales
    )
    WHERE moved_at < TIMESTAMP '2025-01-16'
    GROUP BY ALL
)
SELECT product_id, stock_units,
       count(*) FILTER (expires_at < TIMESTAMP '2025-01-15') AS expired_items,
       count(*) FILTER (expires_at >= TIMESTAMP '2025-01-15') AS expiring_items,
       (min(expires_at) FILTER (expires_at >= TIMESTAMP '2025-01-15'))::DATE AS next_expiry
FROM stock JOIN product_items USING (product_id)
WHERE stock_units > 0 AND family = 'food' AND expires_at < TIMESTAMP '2025-02-15'
GROUP BY ALL
