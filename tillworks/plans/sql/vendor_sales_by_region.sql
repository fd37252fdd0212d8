SELECT
    CASE grouping(region, store_name) WHEN 0 THEN 'vendor' WHEN 1 THEN 'region' ELSE 'currency' END
        AS level,
    currency_code, region, store_name, count(*) AS sales,
    count(DISTINCT customer_line_id) AS buyers,
    sum(quantity)::BIGINT AS quantity, round(sum(quantity * price), 2)::DECIMAL(38, 2) AS amount
FROM matches GROUP BY currency_code, ROLLUP (region, store_name)
