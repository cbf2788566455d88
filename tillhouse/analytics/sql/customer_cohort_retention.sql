WITH cohorts AS (
    SELECT customer_id, min(month_start) AS cohort_month,
           count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM (${dated_sales})
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM (${dated_sales})
JOIN cohorts USING (customer_id)
GROUP BY cohort_month, month_start, cohort_size
