WITH
listed AS (
    SELECT code AS country_code, count(*) AS lines
    FROM lookup_lines WHERE feed = 'country' GROUP BY ALL
),
used AS (SELECT country_code, count(*) AS holders FROM customers GROUP BY ALL)
SELECT country_code, if(lines IS NULL, 'missing', 'repeated') AS problem,
    coalesce(lines, 0) AS country_lines, coalesce(holders, 0) AS customers
FROM listed FULL JOIN used USING (country_code)
WHERE lines IS DISTINCT FROM 1
