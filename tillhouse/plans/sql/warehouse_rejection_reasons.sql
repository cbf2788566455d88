SELECT section, reason, count(*) AS rejected_rows, sum(amount)::DECIMAL(18, 2) AS rejected_amount
FROM (SELECT *, unnest(reasons) AS reason FROM (${checked_warehouse}))
GROUP BY section, reason
