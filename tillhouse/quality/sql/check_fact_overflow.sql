SELECT *, (abs(amount) > 99999999.99) IS TRUE AS amount_overflow,
       (quantity NOT BETWEEN -2147483648 AND 2147483647) IS TRUE AS quantity_overflow
FROM (${fact_sales})
WHERE amount_overflow OR quantity_overflow
