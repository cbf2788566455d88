SELECT *, (rank() OVER (PARTITION BY store_id, year ORDER BY amount DESC))::INT AS place,
       amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY store_id, year), 0)::DOUBLE
           AS store_share
FROM (
    SELECT store_id, year(sold_at)::INT AS year, employee_id,
           round(sum(quantity * unit_price), 2)::DECIMAL(18, 2) AS amount
    FROM retail_sales JOIN employees USING (employee_id)
    GROUP BY ALL
)
