SELECT customer_id, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at,
       count(*) AS line_count, round(sum(quantity * unit_price), 2)::DECIMAL(18, 2) AS amount
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY sold_at) AS spell
    FROM (
        SELECT *, sold_at > lag(sold_at) OVER (PARTITION BY customer_id ORDER BY sold_at)
                            + INTERVAL 720 HOURS AS opens
        FROM retail_sales
    )
)
GROUP BY customer_id, spell
