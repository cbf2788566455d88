SELECT 'report_sales_by_category' AS report, count(*) AS row_count,
       sum(total_amount)::DECIMAL(18, 2) AS total_amount,
       sum(total_quantity)::BIGINT AS total_quantity
FROM (${report_sales_by_category})
UNION ALL
SELECT 'report_customer_totals', count(*), sum(total_amount)::DECIMAL(18, 2), NULL
FROM (${report_customer_totals})
UNION ALL
SELECT 'report_employee_sales', count(*), sum(total_amount)::DECIMAL(18, 2),
       sum(total_quantity)::BIGINT
FROM (${report_employee_sales})
UNION ALL
SELECT 'report_store_visits', count(*), NULL, sum(visits)::BIGINT
FROM (${report_store_visits})
UNION ALL
SELECT 'report_last_purchase', count(*), sum(amount)::DECIMAL(18, 2), NULL
FROM (${report_last_purchase})
