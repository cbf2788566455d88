SELECT key_name, array_to_string([coalesce(part::VARCHAR, '') FOR part IN parts], '|') AS key_value,
       count(*) AS row_count, list_count(parts) < len(parts) AS has_null
FROM (
    SELECT 'sale_id' AS key_name, [sale_id] AS parts FROM retail_sales
    UNION ALL SELECT 'sale_key', [sale_id, employee_id, customer_id, product_id] FROM retail_sales
    UNION ALL SELECT 'purchase_id', [purchase_id] FROM purchases
    UNION ALL SELECT 'city_id', [city_id] FROM cities
    UNION ALL SELECT 'feed_key', [line_no, employee_id, customer_id, product_id] FROM sale_feed
)
GROUP BY key_name, parts
HAVING row_count > 1 OR has_null
