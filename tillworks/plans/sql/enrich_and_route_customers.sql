SELECT line_id, region, first_name, last_name, country_code, city, line_address, phone_no,
    country_name
FROM customers LEFT JOIN countries USING (country_code)
WHERE region IS NOT NULL
