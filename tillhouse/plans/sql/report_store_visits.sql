SELECT address, quantity AS visits, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS calendar_date
FROM (${fact_store_day})
LEFT JOIN (${dim_store}) USING (store_id)
