SELECT CASE grouping(state_code, city_id, store_id)
           WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all' END AS level,
       state_code, city_id, store_id, count(*) AS visits,
       count(DISTINCT customer_id) AS customer_count,
       round(sum(quantity * unit_price), 2)::DECIMAL(18, 2) AS amount
FROM retail_sales
JOIN (SELECT employee_id, store_id FROM employees) USING (employee_id)
JOIN stores USING (store_id)
JOIN addresses USING (address_id)
JOIN cities USING (city_id, state_code)
GROUP BY ROLLUP (state_code, city_id, store_id)
HAVING count(*) > 0
