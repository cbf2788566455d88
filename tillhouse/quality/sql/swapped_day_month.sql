SELECT DISTINCT line_no, sold_on,
       try_strptime(trim(sold_on, ' '), '%m/%d/%Y')::DATE AS month_first,
       try_strptime(trim(sold_on, ' '), '%d/%m/%Y')::DATE AS day_first
FROM sale_feed
WHERE regexp_full_match(sold_on, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *')
  AND year(day_first) >= 1753
  AND day_first <= sent_at::DATE
  AND (month_first <= sent_at::DATE) IS NOT TRUE
