SELECT time_bucket(INTERVAL 1 HOUR, sold_at) AS window_start, region, currency_code,
    count(*) AS sales, count(DISTINCT customer_line_id) AS buyers,
    round(sum(quantity * price), 2)::DECIMAL(38, 2) AS amount
FROM matches WHERE sold_at IS NOT NULL GROUP BY ALL
