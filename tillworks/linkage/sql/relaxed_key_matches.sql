SELECT normalized_phone_number, last_customer_name, sales, count(*) AS candidates,
    min(line_id) AS customer_line_id
FROM unknown_buyers JOIN customers
    ON regexp_replace(normalized_phone_number, '\D', '', 'g') = regexp_replace(phone, '\D', '', 'g')
    AND lower(trim(last_customer_name, ' ')) = lower(trim(last_name, ' '))
WHERE regexp_matches(phone, '[0-9]')
GROUP BY ALL
