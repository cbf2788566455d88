SELECT month_start,
       (row_number() OVER (PARTITION BY month_start ORDER BY amount DESC, customer_id))::INT AS place,
       customer_id, amount
FROM (${customer_cumulative_spend})
QUALIFY place <= 10
