SELECT region, match_key, count(*) AS lines,
    count(DISTINCT (first_name, last_name, country_code, city, line_address, phone_no)) AS versions,
    min(line_id) AS first_line_id, max(line_id) AS last_line_id,
    (SELECT count(*) FROM sales WHERE sales.match_key = customers.match_key) AS sales
FROM customers WHERE region IS NOT NULL
GROUP BY region, match_key HAVING count(*) > 1
