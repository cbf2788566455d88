WITH spend AS (
    SELECT period, date_trunc(period, sold_at)::DATE AS period_start, customer_id,
           sum(line_value) AS total
    FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS period FROM (${dated_sales}))
    GROUP BY ALL
), standings AS (
    SELECT p.period, p.period_start, customer_id,
           round(coalesce(sum(total) FILTER (s.period_start = p.period_start), 0), 2) AS amount,
           round(sum(total), 2) AS cumulative_amount
    FROM (SELECT DISTINCT period, period_start FROM spend) p
    JOIN spend s ON s.period = p.period AND s.period_start <= p.period_start
    GROUP BY p.period, p.period_start, customer_id
)
SELECT period, period_start,
       row_number() OVER (PARTITION BY period, period_start
                          ORDER BY cumulative_amount DESC, customer_id)::INT AS place,
       customer_id, amount::DECIMAL(18, 2) AS amount,
       cumulative_amount::DECIMAL(18, 2) AS cumulative_amount
FROM standings
QUALIFY place <= 100
