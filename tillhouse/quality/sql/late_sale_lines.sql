SELECT *, (latest_day_seen - sold_on)::INT AS days_late
FROM (
    SELECT sale_id, customer_id, product_id, employee_id, sold_at::DATE AS sold_on,
           max(sold_at::DATE) OVER (PARTITION BY employee_id ORDER BY sale_id
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS latest_day_seen
    FROM retail_sales
)
WHERE sold_on < latest_day_seen
