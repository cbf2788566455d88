WITH RECURSIVE below(store_id, top_store_id, depth, state) AS (
    SELECT store_id, store_id, 0, if(head_office_id IS NULL, 'complete', 'broken')
    FROM stores
    WHERE head_office_id IS NULL OR head_office_id NOT IN (SELECT store_id FROM stores)
    UNION ALL
    SELECT s.store_id, top_store_id, depth + 1, state
    FROM below JOIN stores s ON s.head_office_id = below.store_id
)
SELECT store_id, top_store_id, depth, coalesce(state, 'loop') AS chain_state
FROM stores
LEFT JOIN below USING (store_id)
