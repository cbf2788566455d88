SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS calendar_date,
       day(d)::INT AS day, month(d)::INT AS month, year(d)::INT AS year
FROM (
    SELECT unnest(generate_series(make_date(year(min(sold_at)), 1, 1),
                                  make_date(year(max(sold_at)), 12, 31), INTERVAL 1 DAY)) AS d
    FROM retail_sales
)
