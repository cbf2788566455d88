SELECT section,
       count(*) FILTER (len(reasons) = 0) AS loaded_rows,
       count(*) FILTER (len(reasons) > 0) AS rejected_rows,
       (sum(amount) FILTER (len(reasons) = 0))::DECIMAL(18, 2) AS loaded_amount,
       (sum(amount) FILTER (len(reasons) > 0))::DECIMAL(18, 2) AS rejected_amount
FROM (
    SELECT unnest(['dim_date', 'dim_type', 'dim_category', 'dim_product', 'dim_store',
                   'dim_customer', 'dim_employee',
                   'product', 'customer', 'employee_store', 'store_day', 'last_purchase']) AS section
)
LEFT JOIN (${checked_warehouse}) USING (section)
GROUP BY section
