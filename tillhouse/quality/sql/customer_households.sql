WITH RECURSIVE phones AS (
    SELECT customer_id, regexp_replace(raw, '[^0-9]', '', 'g') AS phone
    FROM (SELECT customer_id, unnest([home_phone, mobile_phone]) AS raw FROM customers)
    WHERE length(phone) >= 8 AND phone <> repeat(phone[1], length(phone))
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM phones a JOIN phones b USING (phone)
), reach(customer_id, member) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = member
)
SELECT customer_id, min(member) AS household_id, count(*) AS household_size
FROM reach
GROUP BY customer_id
