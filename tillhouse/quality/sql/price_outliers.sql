SELECT sale_id, customer_id, product_id, employee_id, unit_price, median_price
FROM retail_sales
JOIN (
    SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM retail_sales
    GROUP BY product_id
) USING (product_id)
WHERE unit_price > 3 * median_price OR 3 * unit_price < median_price
