SELECT region, country_code, country_name, count(*) AS customers,
    max(received_at) AS last_received_at
FROM customers LEFT JOIN countries USING (country_code)
WHERE region IS NOT NULL GROUP BY ALL
