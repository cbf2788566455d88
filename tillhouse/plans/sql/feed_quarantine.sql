SELECT line_no, reason, sold_on, quantity, unit_price
FROM (${screened_feed})
WHERE reason IS NOT NULL
