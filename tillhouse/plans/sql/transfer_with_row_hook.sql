SELECT supplier_id, product_id, purchase_id, quantity, bought_at::DATE AS bought_on,
       (quantity * unit_cost)::DECIMAL(38, 2) AS total_cost
FROM purchases
