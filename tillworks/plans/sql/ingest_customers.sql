SELECT line_id, match_key, NULL::VARCHAR AS unique_identity, first_name, last_name, country_code,
    city, line_address, phone_no, NULL::VARCHAR AS country_name
FROM customers
