SELECT employee_id, month_start, role_id, role_name, count(*) AS line_count,
       round(sum(line_value), 2)::DECIMAL(18, 2) AS revenue,
       round(coalesce(sum(line_value * commission_rate), 0), 2)::DECIMAL(18, 2) AS commission
FROM (
    SELECT s.employee_id, month_start, line_value, role_id, commission_rate
    FROM (${dated_sales}) s
    LEFT JOIN employee_roles r ON r.employee_id = s.employee_id AND promoted_at::DATE <= sale_date
    QUALIFY row_number() OVER (PARTITION BY sale_id, customer_id, product_id, s.employee_id
                               ORDER BY promoted_at DESC, role_id DESC) = 1
)
LEFT JOIN roles USING (role_id)
GROUP BY ALL
