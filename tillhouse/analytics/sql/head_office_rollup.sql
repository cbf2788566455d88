WITH RECURSIVE network(head, member) AS (
    SELECT store_id, store_id FROM stores
    UNION
    SELECT head, store_id FROM network JOIN stores ON head_office_id = member
)
SELECT head AS store_id, count(*) AS network_stores, coalesce(sum(lines), 0)::BIGINT AS visits,
       round(coalesce(sum(revenue), 0), 2)::DECIMAL(18, 2) AS amount
FROM network
LEFT JOIN (
    SELECT store_id AS member, count(*) AS lines, sum(quantity * unit_price) AS revenue
    FROM retail_sales JOIN employees USING (employee_id)
    GROUP BY store_id
) USING (member)
GROUP BY head
