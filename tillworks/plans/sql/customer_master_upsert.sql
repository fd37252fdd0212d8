SELECT match_key, line_id, received_at, first_name, last_name, country_code, city, line_address,
    phone_no, count(*) OVER (PARTITION BY match_key) AS lines,
    min(received_at) OVER (PARTITION BY match_key) AS first_received_at
FROM customers
QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY received_at DESC, line_id DESC) = 1
