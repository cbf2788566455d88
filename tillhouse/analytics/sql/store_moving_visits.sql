SELECT store_id, sale_date AS calendar_date, coalesce(lines, 0) AS visits,
       coalesce(sum(lines) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING), 0)::BIGINT AS visits_7d,
       coalesce(sum(lines) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING), 0)::BIGINT AS visits_28d
FROM (
    SELECT store_id,
           unnest(generate_series(DATE '2022-11-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE
               AS sale_date
    FROM stores
)
LEFT JOIN (
    SELECT store_id, sold_at::DATE AS sale_date, count(*) AS lines
    FROM retail_sales JOIN employees USING (employee_id)
    GROUP BY ALL
) USING (store_id, sale_date)
WINDOW by_day AS (PARTITION BY store_id ORDER BY sale_date)
QUALIFY sale_date >= DATE '2023-01-01'
