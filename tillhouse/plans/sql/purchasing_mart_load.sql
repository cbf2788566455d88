SELECT supplier_id, product_id, strftime(bought_at, '%Y%m%d')::INT AS date_key,
       legal_name, city_name, state_name, type_id, count(*) AS line_count,
       sum(p.quantity)::BIGINT AS quantity, sum(p.quantity * unit_cost)::DECIMAL(38, 2) AS cost
FROM purchases p
JOIN suppliers USING (supplier_id)
JOIN (${dim_product}) USING (product_id)
LEFT JOIN (
    SELECT address_id, city_name, state_name
    FROM addresses JOIN cities USING (city_id, state_code) JOIN states USING (state_code)
) USING (address_id)
GROUP BY ALL
