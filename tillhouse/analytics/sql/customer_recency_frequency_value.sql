SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS value_score
FROM (
    SELECT customer_id, (DATE '2025-01-15' - max(sale_date))::INT AS recency_days,
           count(DISTINCT sale_date) AS purchase_days,
           round(sum(line_value), 2)::DECIMAL(18, 2) AS amount
    FROM (${dated_sales})
    GROUP BY customer_id
)
