SELECT *, sold_at::DATE AS sale_date, date_trunc('month', sold_at)::DATE AS month_start,
       CASE WHEN year(sold_at) IN (2023, 2024) THEN strftime(sold_at, '%Y%m%d')::INT END AS date_key,
       (quantity * unit_price)::DECIMAL(38, 4) AS line_value
FROM retail_sales
