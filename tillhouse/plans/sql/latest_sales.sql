SELECT *
FROM (${dated_sales})
QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY sold_at DESC) = 1
