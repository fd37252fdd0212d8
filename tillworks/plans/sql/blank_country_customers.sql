SELECT line_id, match_key, country_code,
    (SELECT count(*) FROM sales WHERE sales.match_key = blank.match_key) AS sales,
    match_key IN (SELECT match_key FROM customers WHERE region IS NOT NULL) AS has_other_line
FROM customers AS blank WHERE region IS NULL
