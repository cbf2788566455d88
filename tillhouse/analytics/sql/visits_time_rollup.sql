SELECT CASE grouping(store_id, year, month, day)
           WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' WHEN 7 THEN 'store'
           ELSE 'all' END AS level,
       store_id, year, month, day, count(*) AS visits
FROM (
    SELECT store_id, year(sold_at)::INT AS year, month(sold_at)::INT AS month,
           day(sold_at)::INT AS day
    FROM retail_sales JOIN employees USING (employee_id)
)
GROUP BY ROLLUP (store_id, year, month, day)
HAVING count(*) > 0
